-- Allocation header, then allocation line, both labelled by id.
SELECT c_allocationline_id, c_allocationhdr_id, CAST(c_allocationhdr_id AS VARCHAR) AS header_label,
       CAST(c_allocationline_id AS VARCHAR) AS line_label
FROM c_allocationline
