"""Default catalog of licence sentences and matching rules for ``licenses``. Licences use their SPDX identifiers."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseRule:
    """A rule that matches a licence when the given sentences appear in sequence."""

    license: str
    category: str
    sentences: tuple[str, ...]


@dataclass(frozen=True)
class LicenseCatalog:
    """The accepted wordings for each sentence identifier, and the rules in order of precedence."""

    wordings: dict[str, list[str]]
    rules: list[LicenseRule]


# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)

# Templates for single-sentence licence declarations.
_DECLARATION_TEMPLATES = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "This work is licensed under {}",
    "This project is licensed under {}",
    "Text is available under {}",
)

# Maps each SPDX identifier to its category and common names.
_LICENSE_NAMES = {
    "MIT": ("permissive", ["MIT License"]),
    "ISC": ("permissive", ["ISC License"]),
    "BSD-2-Clause": ("permissive", ["BSD 2-Clause License"]),
    "BSD-3-Clause": ("permissive", ["BSD 3-Clause License"]),
    "Apache-2.0": (
        "permissive",
        ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    ),
    "MPL-2.0": ("copyleft", ["Mozilla Public License 2.0"]),
    "GPL-2.0": ("copyleft", ["GNU General Public License, version 2", "GPLv2"]),
    "GPL-3.0": ("copyleft", ["GNU General Public License, version 3", "GPLv3"]),
    "LGPL-3.0": ("copyleft", ["GNU Lesser General Public License, version 3"]),
    "AGPL-3.0": ("copyleft", ["GNU Affero General Public License, version 3"]),
    "CC0-1.0": ("public_domain", ["CC0 1.0"]),
    "CC-BY-4.0": (
        "permissive",
        ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        [
            "CC BY-SA 4.0",
            "Creative Commons Attribution-ShareAlike 4.0 International License",
        ],
    ),
    "CC-BY-ND-4.0": ("no_derivatives", ["CC BY-ND 4.0"]),
    "CC-BY-NC-4.0": (
        "non_commercial",
        [
            "CC BY-NC 4.0",
            "Creative Commons Attribution-NonCommercial 4.0 International License",
        ],
    ),
    "CC-BY-NC-SA-4.0": ("non_commercial", ["CC BY-NC-SA 4.0"]),
}

# Sentences from the published licence texts and their standard notices.
_SENTENCES = {
    "rights-reserved": "All rights reserved.",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:"
    ),
    "mit-notice": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software."
    ),
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:"
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer."
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution."
    ),
    "bsd-endorsement": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."
    ),
    "apache-notice": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-compliance": "you may not use this file except in compliance with the License.",
    "mpl-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense-release": "This is free and unencumbered software released into the public domain.",
    **{
        f"gpl-{version}-or-later": (
            "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
            f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later "
            "version."
        )
        for version in (2, 3)
    },
    "gpl-free-software": "This program is free software:",
}

_BSD_CLAUSES = ("bsd-grant", "bsd-source", "bsd-binary")
_FULL_NOTICE_RULES = [
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD_CLAUSES, "bsd-endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    LicenseRule("MIT", "permissive", ("mit-grant", "mit-notice")),
    LicenseRule(
        "GPL-2.0-or-later", "copyleft", ("gpl-free-software", "gpl-2-or-later")
    ),
    LicenseRule(
        "GPL-3.0-or-later", "copyleft", ("gpl-free-software", "gpl-3-or-later")
    ),
    LicenseRule("Apache-2.0", "permissive", ("apache-notice", "apache-compliance")),
    LicenseRule("ISC", "permissive", ("isc-grant",)),
    LicenseRule("MPL-2.0", "copyleft", ("mpl-terms",)),
    LicenseRule("Unlicense", "public_domain", ("unlicense-release",)),
]

CATALOG = LicenseCatalog(
    wordings={
        **{sentence_id: [sentence] for sentence_id, sentence in _SENTENCES.items()},
        **{
            f"declares-{spdx_id}": [
                f"SPDX-License-Identifier: {spdx_id}",
                *(
                    template.format(name)
                    for template in _DECLARATION_TEMPLATES
                    for name in names
                ),
            ]
            for spdx_id, (_, names) in _LICENSE_NAMES.items()
        },
    },
    # "All rights reserved" before a full licence notice is part of that notice and adds no restriction.
    rules=[
        *(
            LicenseRule(
                rule.license, rule.category, ("rights-reserved", *rule.sentences)
            )
            for rule in _FULL_NOTICE_RULES
        ),
        *_FULL_NOTICE_RULES,
        *(
            LicenseRule(spdx_id, category, (f"declares-{spdx_id}",))
            for spdx_id, (category, _) in _LICENSE_NAMES.items()
        ),
        LicenseRule("LicenseRef-All-Rights-Reserved", "reserved", ("rights-reserved",)),
    ],
)
