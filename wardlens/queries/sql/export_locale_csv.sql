-- uses: panel_fact
SELECT 1::BIGINT AS line_no,
       'entity_id;entity_name;period;admissions;bed_days;amount;suspect' AS line
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY entity_id, period),
       concat(
           entity_id, ';',
           if(regexp_matches(entity_name, '[;"\r\n]'),
              '"' || replace(entity_name, '"', '""') || '"', entity_name), ';',
           period, ';',
           replace(admissions::DECIMAL(38, 1)::VARCHAR, '.', ','), ';',
           replace(bed_days::DECIMAL(38, 1)::VARCHAR, '.', ','), ';',
           replace(amount::VARCHAR, '.', ','), ';',
           if(suspect, 'True', 'False')
       )
FROM panel_fact
