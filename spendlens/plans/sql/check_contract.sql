SELECT CAST(NULL AS VARCHAR) AS mart_name, CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS expected_type,
    CAST(NULL AS VARCHAR) AS actual_type, CAST(NULL AS VARCHAR) AS problem
WHERE false
