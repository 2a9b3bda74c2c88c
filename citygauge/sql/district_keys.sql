-- Key, title-cased name and area for every district row.
SELECT fields.c_ar AS c_ar,
       CASE WHEN fields.c_ar IS NOT NULL THEN printf('750%02d', fields.c_ar) END AS arrondissement,
       CASE WHEN fields.l_aroff IS NOT NULL THEN array_to_string(
           list_transform(regexp_extract_all(fields.l_aroff, '\p{L}+|\P{L}+'),
                          lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(t[1]) || lower(t[2:]) ELSE t END),
           '') END AS name,
       CAST(fields.surface AS DOUBLE) / 1e6 AS area_km2
FROM district_records
