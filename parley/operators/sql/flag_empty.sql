-- Whether each distinct message's content is exactly empty.
SELECT DISTINCT id, content = '' AS is_empty FROM messages
