-- Bank statement, then statement line.
SELECT c_bankstatementline_id, c_bankstatement_id, CAST(c_bankstatement_id AS VARCHAR) AS statement_label,
       line, CAST(line AS VARCHAR) AS line_label
FROM c_bankstatementline
