SELECT file_id, lot, message_id
FROM messages
WHERE file_id IN (SELECT file_id FROM file_index WHERE file_state = 'LOADED')
