from hypothesis import settings

# A test's first example includes import time, so a per-example deadline would be flaky.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")
