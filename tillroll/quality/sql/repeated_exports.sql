SELECT file_name, min(file_name) OVER same_content AS same_as, count(*) OVER same_content AS copies,
    strlen(content) AS file_bytes
FROM export_files
WINDOW same_content AS (PARTITION BY content)
QUALIFY file_name <> same_as
