-- Every prefix is tested against every claim.
WITH prefixes AS (
    SELECT printf('%s%02d', chr((65 + place // 100)::INT), place % 100) AS prefix
    FROM range(2600) AS places(place)
), items AS (
    SELECT gbd_nombre, unnest(string_split(icd_ranges, ',')) AS item FROM cause_groups
), ranges AS (
    SELECT gbd_nombre,
           regexp_extract(item, '^ *([A-Z]\d\d)', 1) AS low,
           if(contains(item, '-'), regexp_extract(item, '^[^-]*- *([A-Z]\d\d)', 1), low) AS high
    FROM items
), claims AS (
    SELECT prefix, 1 AS tried, 'override' AS tier, gbd_nombre
    FROM prefixes JOIN cause_groups ON list_contains(override_codes, prefix)
    UNION
    SELECT prefix, 2, 'range', gbd_nombre
    FROM prefixes JOIN ranges ON low <> '' AND prefix BETWEEN low AND high
    UNION
    SELECT prefix, 3, 'name_only', gbd_nombre
    FROM prefixes JOIN cause_groups ON list_contains(name_only_codes, prefix)
), sole AS (
    FROM claims QUALIFY count(*) OVER (PARTITION BY prefix, tier) = 1
)
SELECT prefix, tier, gbd_nombre,
       if(tier = 'name_only', NULL, gbd_code) AS gbd_code,
       if(tier = 'name_only', NULL, gbd_cause_id) AS gbd_cause_id
FROM sole JOIN cause_groups USING (gbd_nombre)
QUALIFY tried = min(tried) OVER (PARTITION BY prefix)
