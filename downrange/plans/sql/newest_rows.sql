-- Each launch's newest row in `candidate_rows`.
SELECT * EXCLUDE (newness) FROM {{ranked_rows}} WHERE newness = 1
