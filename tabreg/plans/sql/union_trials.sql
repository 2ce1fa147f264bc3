SELECT source, trial_id, features, cv_mae FROM trial_ledger WHERE experiment = 'rf_d14_t4_keep117'
