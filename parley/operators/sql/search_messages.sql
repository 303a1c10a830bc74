-- Distinct messages whose lower-cased content contains 'pel'.
SELECT DISTINCT * FROM messages WHERE contains(lower(content), lower('pel'))
