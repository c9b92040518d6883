SELECT nullif(COLUMNS(* EXCLUDE (is_late))::VARCHAR, '') AS "\0",
       if(is_late, 'True', 'False') AS is_late
FROM staging_loans
