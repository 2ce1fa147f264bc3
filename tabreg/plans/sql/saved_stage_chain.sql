-- Buckets of unlabelled claims, nulls replaced by the medians of the labelled ones.
WITH medians AS (
    SELECT [
        coalesce(median(cont1), 0), coalesce(median(cont2), 0), coalesce(median(cont3), 0),
        coalesce(median(cont4), 0), coalesce(median(cont5), 0), coalesce(median(cont6), 0),
        coalesce(median(cont7), 0), coalesce(median(cont8), 0), coalesce(median(cont9), 0),
        coalesce(median(cont10), 0), coalesce(median(cont11), 0), coalesce(median(cont12), 0),
        coalesce(median(cont13), 0), coalesce(median(cont14), 0)] AS m
    FROM (SELECT DISTINCT ON (id) * FROM claim_train)),
scored AS (
    SELECT DISTINCT ON (id) id, [
        cont1, cont2, cont3, cont4, cont5, cont6, cont7,
        cont8, cont9, cont10, cont11, cont12, cont13, cont14] AS x
    FROM claim_score)
SELECT id, list_transform(range(1, 15), lambda i: CAST(trunc(coalesce(x[i], m[i]) * 10) AS INTEGER)) AS buckets
FROM scored, medians
