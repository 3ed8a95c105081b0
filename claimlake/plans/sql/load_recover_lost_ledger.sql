-- uses: load_file_completion
SELECT file_id, inserted AS first_inserted, 0::BIGINT AS second_inserted, inserted + c.recovered AS recovered,
    inserted + c.recovered + (SELECT count(*) FROM load_ledger l WHERE l.file_id = c.file_id) AS ledger_rows,
    new_state AS final_state
FROM load_file_completion c
