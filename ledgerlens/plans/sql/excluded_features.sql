-- uses: feature_profile
SELECT statistic, status, n_missing FROM feature_profile WHERE status <> 'used'
