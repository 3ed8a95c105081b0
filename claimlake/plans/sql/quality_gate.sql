-- uses: gated_recordings
SELECT lot, file_id, message_id, resource_ref, isrc, gate_reason AS reason FROM gated_recordings
