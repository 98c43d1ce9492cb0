SELECT * EXCLUDE (version, billed_ever) FROM cutoff_sums WHERE version = 'corrected'
