SELECT id, list_value(*COLUMNS('^cat[0-9]+$')) AS cat_values
FROM (SELECT DISTINCT id, COALESCE(COLUMNS('^cat[0-9]+$'), '') FROM claim_train)
