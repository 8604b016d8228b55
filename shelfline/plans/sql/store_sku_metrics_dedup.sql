SELECT * EXCLUDE (basis) FROM pair_verdicts WHERE basis = 'once'
