-- Exact number of distinct words per file.
SELECT file_name, CAST(len(list_distinct(regexp_extract_all(body, '[^ \t\n\r\f]+'))) AS BIGINT) AS distinct_words FROM text_files
