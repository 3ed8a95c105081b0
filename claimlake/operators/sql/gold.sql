-- uses: silver
SELECT * FROM silver WHERE rule_reason IS NULL
