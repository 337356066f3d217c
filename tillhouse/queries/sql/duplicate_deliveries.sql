-- uses: landed_documents
SELECT dataset, file_name, load_ts, records,
    first_value(file_name) OVER copies AS original_file_name,
    first_value(load_ts) OVER copies AS original_load_ts
FROM (
    SELECT dataset, file_name, load_ts, count(*) AS records,
        list(raw_data ORDER BY raw_data) AS documents
    FROM landed_documents
    GROUP BY ALL
)
WINDOW copies AS (PARTITION BY dataset, documents ORDER BY load_ts, file_name)
QUALIFY row_number() OVER copies > 1
