-- Per folder: file count and the folder's files joined in file-name order (DuckDB dialect).
SELECT source AS directory, count(*) AS file_count,
       string_agg('File: ' || CAST(doc_id AS VARCHAR) || '.md' || chr(10) || chr(10) || text,
                  chr(10) || chr(10) || '=== FILE SEPARATOR ===' || chr(10) || chr(10)
                  ORDER BY CAST(doc_id AS VARCHAR) || '.md', text) AS bundle
FROM documents GROUP BY source
