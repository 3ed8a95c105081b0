SELECT file_state, count(*) AS files, count(DISTINCT lot) AS lots FROM file_index GROUP BY file_state
