-- The lines below the header of every delivered file, each with its fields by header name.
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) AS fields
    FROM raw_lines
)
SELECT l.*, h.line_text AS header_text, len(l.fields) = len(h.fields) AS fits,
       regexp_extract(l.file_name, '^[MW](.*)\.csv$', 1) AS family,
       CASE WHEN fits THEN map(h.fields, list_transform(l.fields, lambda field: nullif(field, ''))) END AS texts,
       CASE WHEN fits THEN map(h.fields, list_transform(
           l.fields, lambda field: CASE WHEN regexp_full_match(field, '[0-9]{1,9}') THEN try_cast(field AS INT) END
       )) END AS numbers,
       CASE WHEN list_contains(h.fields, 'Gender') THEN texts['Gender'] ELSE l.file_name[1] END AS gender
FROM split l
LEFT JOIN split h ON h.drop_id = l.drop_id AND h.file_name = l.file_name AND h.line_no = 1
WHERE l.line_no > 1
