-- uses: silver
SELECT lot, file_id, message_id, resource_ref, isrc, rule_reason AS reason
FROM silver
WHERE rule_reason IS NOT NULL
