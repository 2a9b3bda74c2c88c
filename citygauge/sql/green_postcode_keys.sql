-- Every green-space row with its raw postcode and prefix key.
SELECT recordid,
       fields.adresse_codepostal AS raw_postcode,
       CASE WHEN substr(fields.adresse_codepostal, 1, 5) IN (SELECT printf('750%02d', i) FROM range(1, 21) t(i))
            THEN substr(fields.adresse_codepostal, 1, 5) END AS arrondissement
FROM green_space_records
