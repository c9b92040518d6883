SELECT table_name, rule, column_name, violations, violations = 0 AS passed
FROM rule_violations
WHERE data_set = 'landed'
