-- uses: gated_recordings
SELECT * FROM gated_recordings WHERE gate_reason IS NULL
