SELECT * EXCLUDE (version) FROM cutoff_reports WHERE version = 'candidate'
