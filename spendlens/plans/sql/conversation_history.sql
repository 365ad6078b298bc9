-- Ordered messages per conversation with the assistant system message first (DuckDB dialect).
SELECT conv_id,
       list_concat([{'role': 'system', 'text': 'You are a helpful assistant.'}],
                   list({'role': role, 'text': text} ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST))
           AS messages,
       count(*) AS n_turns
FROM conversations GROUP BY conv_id
