SELECT * EXCLUDE (matched_on, known_on) FROM sales
