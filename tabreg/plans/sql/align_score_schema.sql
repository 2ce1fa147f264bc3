SELECT id, list_value(*COLUMNS('^cat[0-9]+$')) AS cats,
       CAST(list_value(*COLUMNS('^cont[0-9]+$')) AS DOUBLE[]) AS conts, 0.0::DOUBLE AS loss
FROM claim_score
