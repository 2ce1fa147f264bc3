SELECT id,
       [cat1, cat9, cat10, cat11, cat12, cat13, cat14, cat15, cat16, cat17, cat18, cat19, cat20,
        cat21, cat22, cat23, cat24, cat25, cat26, cat27, cat28, cat29, cat30, cat31, cat32, cat33,
        cat34, cat35, cat36, cat37, cat38, cat39, cat40, cat41, cat42, cat43, cat44, cat45, cat46,
        cat47, cat48, cat49, cat50, cat51, cat52, cat53, cat54, cat55, cat56, cat57, cat58, cat59,
        cat60, cat61, cat62, cat63, cat64, cat65, cat66, cat67, cat68, cat69, cat70, cat71, cat72,
        cat73, cat74, cat75, cat76, cat77, cat78, cat79, cat80, cat81, cat82, cat83, cat84, cat85,
        cat86, cat87, cat88, cat89, cat90, cat91, cat92, cat93, cat94, cat95, cat97, cat98, cat99,
        cat100, cat101, cat102, cat103, cat104, cat105, cat106, cat107, cat108, cat109, cat110,
        cat111, cat112, cat113, cat114, cat115, cat116] AS cats,
       CAST([i FOR i IN range(0, 116) IF i NOT IN (1, 2, 3, 4, 5, 6, 7, 95)] AS INTEGER[]) AS cat_ids,
       CAST(list_value(*COLUMNS('^cont[0-9]+$')) AS DOUBLE[]) AS conts, loss
FROM (SELECT DISTINCT * FROM claim_train)
