-- Stored table sizes (distinct keys) after the CRM load, the payment load and one refresh.
-- A CRM row whose used date fields do not all parse is set aside by the load as a whole.
WITH tl AS (
WITH ok AS (SELECT * FROM crm_feed WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
r AS (SELECT row_number() OVER (ORDER BY landed_at, file_name, pos) AS seq, file_name, pos,
       CASE WHEN json_type(payload, '$."Lead_id"') IS NULL OR json_type(payload, '$."Lead_id"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Lead_id"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Lead_id"'), '') WHEN json_type(payload, '$."Lead_id"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Lead_id"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Lead_id"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Lead_id"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Lead_id"') WHEN CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Lead_id"') END AS "Lead_id",
       CASE WHEN json_type(payload, '$."Emp_id"') IS NULL OR json_type(payload, '$."Emp_id"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Emp_id"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Emp_id"'), '') WHEN json_type(payload, '$."Emp_id"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Emp_id"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Emp_id"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Emp_id"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Emp_id"') WHEN CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Emp_id"') END AS "Emp_id",
       CASE WHEN json_type(payload, '$."assign_BD"') IS NULL OR json_type(payload, '$."assign_BD"') = 'NULL' THEN NULL WHEN json_type(payload, '$."assign_BD"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."assign_BD"'), '') WHEN json_type(payload, '$."assign_BD"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."assign_BD"') = 'true' THEN 'true' END WHEN json_type(payload, '$."assign_BD"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."assign_BD"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."assign_BD"') WHEN CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."assign_BD"') END AS "assign_BD",
       CASE WHEN json_type(payload, '$."Agent"') IS NULL OR json_type(payload, '$."Agent"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Agent"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Agent"'), '') WHEN json_type(payload, '$."Agent"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Agent"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Agent"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Agent"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Agent"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Agent"') WHEN CAST(json_extract(payload, '$."Agent"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Agent"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Agent"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Agent"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Agent"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Agent"') END AS "Agent",
       CASE WHEN json_type(payload, '$."employeeEmail"') IS NULL OR json_type(payload, '$."employeeEmail"') = 'NULL' THEN NULL WHEN json_type(payload, '$."employeeEmail"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."employeeEmail"'), '') WHEN json_type(payload, '$."employeeEmail"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."employeeEmail"') = 'true' THEN 'true' END WHEN json_type(payload, '$."employeeEmail"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."employeeEmail"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."employeeEmail"') WHEN CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."employeeEmail"') END AS "employeeEmail",
       CASE WHEN json_type(payload, '$."team_name"') IS NULL OR json_type(payload, '$."team_name"') = 'NULL' THEN NULL WHEN json_type(payload, '$."team_name"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."team_name"'), '') WHEN json_type(payload, '$."team_name"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."team_name"') = 'true' THEN 'true' END WHEN json_type(payload, '$."team_name"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."team_name"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."team_name"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."team_name"') WHEN CAST(json_extract(payload, '$."team_name"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."team_name"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."team_name"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."team_name"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."team_name"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."team_name"') END AS "team_name",
       CASE WHEN json_type(payload, '$."sources"') IS NULL OR json_type(payload, '$."sources"') = 'NULL' THEN NULL WHEN json_type(payload, '$."sources"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."sources"'), '') WHEN json_type(payload, '$."sources"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."sources"') = 'true' THEN 'true' END WHEN json_type(payload, '$."sources"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."sources"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."sources"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."sources"') WHEN CAST(json_extract(payload, '$."sources"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."sources"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."sources"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."sources"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."sources"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."sources"') END AS "sources",
       CASE WHEN json_type(payload, '$."source_tag"') IS NULL OR json_type(payload, '$."source_tag"') = 'NULL' THEN NULL WHEN json_type(payload, '$."source_tag"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."source_tag"'), '') WHEN json_type(payload, '$."source_tag"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."source_tag"') = 'true' THEN 'true' END WHEN json_type(payload, '$."source_tag"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."source_tag"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."source_tag"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."source_tag"') WHEN CAST(json_extract(payload, '$."source_tag"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."source_tag"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."source_tag"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."source_tag"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."source_tag"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."source_tag"') END AS "source_tag",
       CASE WHEN json_type(payload, '$."stage"') IS NULL OR json_type(payload, '$."stage"') = 'NULL' THEN NULL WHEN json_type(payload, '$."stage"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."stage"'), '') WHEN json_type(payload, '$."stage"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."stage"') = 'true' THEN 'true' END WHEN json_type(payload, '$."stage"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."stage"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."stage"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."stage"') WHEN CAST(json_extract(payload, '$."stage"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."stage"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."stage"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."stage"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."stage"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."stage"') END AS "stage",
       CASE WHEN json_type(payload, '$."Open_Closed"') IS NULL OR json_type(payload, '$."Open_Closed"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Open_Closed"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Open_Closed"'), '') WHEN json_type(payload, '$."Open_Closed"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Open_Closed"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Open_Closed"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Open_Closed"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Open_Closed"') WHEN CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Open_Closed"') END AS "Open_Closed",
       CASE WHEN json_type(payload, '$."currentStatus"') IS NULL OR json_type(payload, '$."currentStatus"') = 'NULL' THEN NULL WHEN json_type(payload, '$."currentStatus"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."currentStatus"'), '') WHEN json_type(payload, '$."currentStatus"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."currentStatus"') = 'true' THEN 'true' END WHEN json_type(payload, '$."currentStatus"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."currentStatus"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."currentStatus"') WHEN CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."currentStatus"') END AS "currentStatus",
       CASE WHEN json_type(payload, '$."lastCallStatus"') IS NULL OR json_type(payload, '$."lastCallStatus"') = 'NULL' THEN NULL WHEN json_type(payload, '$."lastCallStatus"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."lastCallStatus"'), '') WHEN json_type(payload, '$."lastCallStatus"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."lastCallStatus"') = 'true' THEN 'true' END WHEN json_type(payload, '$."lastCallStatus"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."lastCallStatus"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."lastCallStatus"') WHEN CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."lastCallStatus"') END AS "lastCallStatus",
       CASE WHEN json_type(payload, '$."Sale_Number"') IS NULL OR json_type(payload, '$."Sale_Number"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Sale_Number"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Sale_Number"'), '') WHEN json_type(payload, '$."Sale_Number"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Sale_Number"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Sale_Number"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Sale_Number"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Sale_Number"') WHEN CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Sale_Number"') END AS "Sale_Number",
       CASE WHEN json_type(payload, '$."Sale_Amount"') IS NULL OR json_type(payload, '$."Sale_Amount"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Sale_Amount"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Sale_Amount"'), '') WHEN json_type(payload, '$."Sale_Amount"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Sale_Amount"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Sale_Amount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Sale_Amount"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Sale_Amount"') WHEN CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Sale_Amount"') END AS "Sale_Amount",
       CASE WHEN json_type(payload, '$."lead_Mobile"') IS NULL OR json_type(payload, '$."lead_Mobile"') = 'NULL' THEN NULL WHEN json_type(payload, '$."lead_Mobile"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."lead_Mobile"'), '') WHEN json_type(payload, '$."lead_Mobile"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."lead_Mobile"') = 'true' THEN 'true' END WHEN json_type(payload, '$."lead_Mobile"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."lead_Mobile"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."lead_Mobile"') WHEN CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."lead_Mobile"') END AS "lead_Mobile",
       CASE WHEN json_type(payload, '$."lead_email"') IS NULL OR json_type(payload, '$."lead_email"') = 'NULL' THEN NULL WHEN json_type(payload, '$."lead_email"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."lead_email"'), '') WHEN json_type(payload, '$."lead_email"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."lead_email"') = 'true' THEN 'true' END WHEN json_type(payload, '$."lead_email"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."lead_email"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."lead_email"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."lead_email"') WHEN CAST(json_extract(payload, '$."lead_email"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."lead_email"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."lead_email"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."lead_email"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."lead_email"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."lead_email"') END AS "lead_email",
       CASE WHEN json_type(payload, '$."lead_name"') IS NULL OR json_type(payload, '$."lead_name"') = 'NULL' THEN NULL WHEN json_type(payload, '$."lead_name"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."lead_name"'), '') WHEN json_type(payload, '$."lead_name"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."lead_name"') = 'true' THEN 'true' END WHEN json_type(payload, '$."lead_name"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."lead_name"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."lead_name"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."lead_name"') WHEN CAST(json_extract(payload, '$."lead_name"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."lead_name"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."lead_name"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."lead_name"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."lead_name"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."lead_name"') END AS "lead_name",
       CASE WHEN json_type(payload, '$."State"') IS NULL OR json_type(payload, '$."State"') = 'NULL' THEN NULL WHEN json_type(payload, '$."State"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."State"'), '') WHEN json_type(payload, '$."State"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."State"') = 'true' THEN 'true' END WHEN json_type(payload, '$."State"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."State"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."State"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."State"') WHEN CAST(json_extract(payload, '$."State"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."State"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."State"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."State"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."State"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."State"') END AS "State",
       CASE WHEN json_type(payload, '$."Lead_Category"') IS NULL OR json_type(payload, '$."Lead_Category"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Lead_Category"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Lead_Category"'), '') WHEN json_type(payload, '$."Lead_Category"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Lead_Category"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Lead_Category"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Lead_Category"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Lead_Category"') WHEN CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Lead_Category"') END AS "Lead_Category",
       CASE WHEN json_type(payload, '$."Assign_Date"') IS NULL OR json_type(payload, '$."Assign_Date"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Assign_Date"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Assign_Date"'), '') WHEN json_type(payload, '$."Assign_Date"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Assign_Date"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Assign_Date"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Assign_Date"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Assign_Date"') WHEN CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Assign_Date"') END AS "Assign_Date",
       CASE WHEN json_type(payload, '$."assignOn"') IS NULL OR json_type(payload, '$."assignOn"') = 'NULL' THEN NULL WHEN json_type(payload, '$."assignOn"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."assignOn"'), '') WHEN json_type(payload, '$."assignOn"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."assignOn"') = 'true' THEN 'true' END WHEN json_type(payload, '$."assignOn"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."assignOn"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."assignOn"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."assignOn"') WHEN CAST(json_extract(payload, '$."assignOn"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."assignOn"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."assignOn"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."assignOn"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."assignOn"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."assignOn"') END AS "assignOn",
       CASE WHEN json_type(payload, '$."assign_expOn"') IS NULL OR json_type(payload, '$."assign_expOn"') = 'NULL' THEN NULL WHEN json_type(payload, '$."assign_expOn"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."assign_expOn"'), '') WHEN json_type(payload, '$."assign_expOn"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."assign_expOn"') = 'true' THEN 'true' END WHEN json_type(payload, '$."assign_expOn"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."assign_expOn"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."assign_expOn"') WHEN CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."assign_expOn"') END AS "assign_expOn",
       CASE WHEN json_type(payload, '$."calls"') IS NULL OR json_type(payload, '$."calls"') = 'NULL' THEN NULL WHEN json_type(payload, '$."calls"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."calls"'), '') WHEN json_type(payload, '$."calls"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."calls"') = 'true' THEN 'true' END WHEN json_type(payload, '$."calls"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."calls"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."calls"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."calls"') WHEN CAST(json_extract(payload, '$."calls"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."calls"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."calls"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."calls"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."calls"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."calls"') END AS "calls",
       CASE WHEN json_type(payload, '$."Chase"') IS NULL OR json_type(payload, '$."Chase"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Chase"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Chase"'), '') WHEN json_type(payload, '$."Chase"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Chase"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Chase"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Chase"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Chase"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Chase"') WHEN CAST(json_extract(payload, '$."Chase"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Chase"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Chase"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Chase"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Chase"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Chase"') END AS "Chase",
       CASE WHEN json_type(payload, '$."callDurationAmeyo"') IS NULL OR json_type(payload, '$."callDurationAmeyo"') = 'NULL' THEN NULL WHEN json_type(payload, '$."callDurationAmeyo"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."callDurationAmeyo"'), '') WHEN json_type(payload, '$."callDurationAmeyo"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."callDurationAmeyo"') = 'true' THEN 'true' END WHEN json_type(payload, '$."callDurationAmeyo"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."callDurationAmeyo"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."callDurationAmeyo"') WHEN CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."callDurationAmeyo"') END AS "callDurationAmeyo",
       CASE WHEN json_type(payload, '$."Duration"') IS NULL OR json_type(payload, '$."Duration"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Duration"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Duration"'), '') WHEN json_type(payload, '$."Duration"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Duration"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Duration"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Duration"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Duration"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Duration"') WHEN CAST(json_extract(payload, '$."Duration"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Duration"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Duration"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Duration"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Duration"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Duration"') END AS "Duration",
       CASE WHEN json_type(payload, '$."CallDuration"') IS NULL OR json_type(payload, '$."CallDuration"') = 'NULL' THEN NULL WHEN json_type(payload, '$."CallDuration"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."CallDuration"'), '') WHEN json_type(payload, '$."CallDuration"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."CallDuration"') = 'true' THEN 'true' END WHEN json_type(payload, '$."CallDuration"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."CallDuration"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."CallDuration"') WHEN CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."CallDuration"') END AS "CallDuration"
FROM ok),
c AS (SELECT seq, trim(regexp_replace(regexp_replace(trim(team_name), '^Team\s+', ''), '\s*(ATL\s*)?\((Select|AGM|ASM)\)\s*$', '')) AS cleaned FROM r WHERE Lead_id IS NOT NULL AND team_name IS NOT NULL),
s AS (SELECT seq, cleaned, regexp_replace(regexp_replace(lower(cleaned), '[^a-z0-9]+', '_', 'g'), '^_|_$', '', 'g') AS slug FROM c WHERE cleaned <> ''),
newl AS (SELECT left('tl_' || slug, 50) AS tl_id, arg_min(left(cleaned, 100), seq) AS name, min(seq) AS first_seq FROM s GROUP BY 1)
SELECT tl_id, name FROM team_leaders
UNION ALL
SELECT tl_id, name FROM newl WHERE tl_id NOT IN (SELECT tl_id FROM team_leaders WHERE tl_id IS NOT NULL)
),
reps_crm AS (
WITH ok AS (SELECT * FROM crm_feed WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
r AS (SELECT row_number() OVER (ORDER BY landed_at, file_name, pos) AS seq, file_name, pos,
       CASE WHEN json_type(payload, '$."Lead_id"') IS NULL OR json_type(payload, '$."Lead_id"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Lead_id"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Lead_id"'), '') WHEN json_type(payload, '$."Lead_id"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Lead_id"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Lead_id"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Lead_id"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Lead_id"') WHEN CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Lead_id"') END AS "Lead_id",
       CASE WHEN json_type(payload, '$."Emp_id"') IS NULL OR json_type(payload, '$."Emp_id"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Emp_id"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Emp_id"'), '') WHEN json_type(payload, '$."Emp_id"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Emp_id"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Emp_id"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Emp_id"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Emp_id"') WHEN CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Emp_id"') END AS "Emp_id",
       CASE WHEN json_type(payload, '$."assign_BD"') IS NULL OR json_type(payload, '$."assign_BD"') = 'NULL' THEN NULL WHEN json_type(payload, '$."assign_BD"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."assign_BD"'), '') WHEN json_type(payload, '$."assign_BD"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."assign_BD"') = 'true' THEN 'true' END WHEN json_type(payload, '$."assign_BD"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."assign_BD"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."assign_BD"') WHEN CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."assign_BD"') END AS "assign_BD",
       CASE WHEN json_type(payload, '$."Agent"') IS NULL OR json_type(payload, '$."Agent"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Agent"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Agent"'), '') WHEN json_type(payload, '$."Agent"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Agent"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Agent"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Agent"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Agent"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Agent"') WHEN CAST(json_extract(payload, '$."Agent"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Agent"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Agent"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Agent"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Agent"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Agent"') END AS "Agent",
       CASE WHEN json_type(payload, '$."employeeEmail"') IS NULL OR json_type(payload, '$."employeeEmail"') = 'NULL' THEN NULL WHEN json_type(payload, '$."employeeEmail"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."employeeEmail"'), '') WHEN json_type(payload, '$."employeeEmail"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."employeeEmail"') = 'true' THEN 'true' END WHEN json_type(payload, '$."employeeEmail"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."employeeEmail"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."employeeEmail"') WHEN CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."employeeEmail"') END AS "employeeEmail",
       CASE WHEN json_type(payload, '$."team_name"') IS NULL OR json_type(payload, '$."team_name"') = 'NULL' THEN NULL WHEN json_type(payload, '$."team_name"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."team_name"'), '') WHEN json_type(payload, '$."team_name"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."team_name"') = 'true' THEN 'true' END WHEN json_type(payload, '$."team_name"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."team_name"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."team_name"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."team_name"') WHEN CAST(json_extract(payload, '$."team_name"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."team_name"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."team_name"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."team_name"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."team_name"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."team_name"') END AS "team_name",
       CASE WHEN json_type(payload, '$."sources"') IS NULL OR json_type(payload, '$."sources"') = 'NULL' THEN NULL WHEN json_type(payload, '$."sources"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."sources"'), '') WHEN json_type(payload, '$."sources"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."sources"') = 'true' THEN 'true' END WHEN json_type(payload, '$."sources"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."sources"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."sources"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."sources"') WHEN CAST(json_extract(payload, '$."sources"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."sources"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."sources"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."sources"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."sources"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."sources"') END AS "sources",
       CASE WHEN json_type(payload, '$."source_tag"') IS NULL OR json_type(payload, '$."source_tag"') = 'NULL' THEN NULL WHEN json_type(payload, '$."source_tag"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."source_tag"'), '') WHEN json_type(payload, '$."source_tag"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."source_tag"') = 'true' THEN 'true' END WHEN json_type(payload, '$."source_tag"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."source_tag"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."source_tag"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."source_tag"') WHEN CAST(json_extract(payload, '$."source_tag"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."source_tag"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."source_tag"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."source_tag"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."source_tag"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."source_tag"') END AS "source_tag",
       CASE WHEN json_type(payload, '$."stage"') IS NULL OR json_type(payload, '$."stage"') = 'NULL' THEN NULL WHEN json_type(payload, '$."stage"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."stage"'), '') WHEN json_type(payload, '$."stage"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."stage"') = 'true' THEN 'true' END WHEN json_type(payload, '$."stage"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."stage"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."stage"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."stage"') WHEN CAST(json_extract(payload, '$."stage"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."stage"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."stage"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."stage"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."stage"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."stage"') END AS "stage",
       CASE WHEN json_type(payload, '$."Open_Closed"') IS NULL OR json_type(payload, '$."Open_Closed"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Open_Closed"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Open_Closed"'), '') WHEN json_type(payload, '$."Open_Closed"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Open_Closed"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Open_Closed"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Open_Closed"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Open_Closed"') WHEN CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Open_Closed"') END AS "Open_Closed",
       CASE WHEN json_type(payload, '$."currentStatus"') IS NULL OR json_type(payload, '$."currentStatus"') = 'NULL' THEN NULL WHEN json_type(payload, '$."currentStatus"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."currentStatus"'), '') WHEN json_type(payload, '$."currentStatus"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."currentStatus"') = 'true' THEN 'true' END WHEN json_type(payload, '$."currentStatus"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."currentStatus"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."currentStatus"') WHEN CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."currentStatus"') END AS "currentStatus",
       CASE WHEN json_type(payload, '$."lastCallStatus"') IS NULL OR json_type(payload, '$."lastCallStatus"') = 'NULL' THEN NULL WHEN json_type(payload, '$."lastCallStatus"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."lastCallStatus"'), '') WHEN json_type(payload, '$."lastCallStatus"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."lastCallStatus"') = 'true' THEN 'true' END WHEN json_type(payload, '$."lastCallStatus"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."lastCallStatus"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."lastCallStatus"') WHEN CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."lastCallStatus"') END AS "lastCallStatus",
       CASE WHEN json_type(payload, '$."Sale_Number"') IS NULL OR json_type(payload, '$."Sale_Number"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Sale_Number"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Sale_Number"'), '') WHEN json_type(payload, '$."Sale_Number"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Sale_Number"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Sale_Number"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Sale_Number"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Sale_Number"') WHEN CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Sale_Number"') END AS "Sale_Number",
       CASE WHEN json_type(payload, '$."Sale_Amount"') IS NULL OR json_type(payload, '$."Sale_Amount"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Sale_Amount"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Sale_Amount"'), '') WHEN json_type(payload, '$."Sale_Amount"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Sale_Amount"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Sale_Amount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Sale_Amount"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Sale_Amount"') WHEN CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Sale_Amount"') END AS "Sale_Amount",
       CASE WHEN json_type(payload, '$."lead_Mobile"') IS NULL OR json_type(payload, '$."lead_Mobile"') = 'NULL' THEN NULL WHEN json_type(payload, '$."lead_Mobile"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."lead_Mobile"'), '') WHEN json_type(payload, '$."lead_Mobile"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."lead_Mobile"') = 'true' THEN 'true' END WHEN json_type(payload, '$."lead_Mobile"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."lead_Mobile"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."lead_Mobile"') WHEN CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."lead_Mobile"') END AS "lead_Mobile",
       CASE WHEN json_type(payload, '$."lead_email"') IS NULL OR json_type(payload, '$."lead_email"') = 'NULL' THEN NULL WHEN json_type(payload, '$."lead_email"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."lead_email"'), '') WHEN json_type(payload, '$."lead_email"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."lead_email"') = 'true' THEN 'true' END WHEN json_type(payload, '$."lead_email"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."lead_email"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."lead_email"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."lead_email"') WHEN CAST(json_extract(payload, '$."lead_email"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."lead_email"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."lead_email"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."lead_email"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."lead_email"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."lead_email"') END AS "lead_email",
       CASE WHEN json_type(payload, '$."lead_name"') IS NULL OR json_type(payload, '$."lead_name"') = 'NULL' THEN NULL WHEN json_type(payload, '$."lead_name"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."lead_name"'), '') WHEN json_type(payload, '$."lead_name"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."lead_name"') = 'true' THEN 'true' END WHEN json_type(payload, '$."lead_name"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."lead_name"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."lead_name"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."lead_name"') WHEN CAST(json_extract(payload, '$."lead_name"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."lead_name"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."lead_name"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."lead_name"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."lead_name"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."lead_name"') END AS "lead_name",
       CASE WHEN json_type(payload, '$."State"') IS NULL OR json_type(payload, '$."State"') = 'NULL' THEN NULL WHEN json_type(payload, '$."State"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."State"'), '') WHEN json_type(payload, '$."State"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."State"') = 'true' THEN 'true' END WHEN json_type(payload, '$."State"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."State"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."State"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."State"') WHEN CAST(json_extract(payload, '$."State"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."State"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."State"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."State"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."State"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."State"') END AS "State",
       CASE WHEN json_type(payload, '$."Lead_Category"') IS NULL OR json_type(payload, '$."Lead_Category"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Lead_Category"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Lead_Category"'), '') WHEN json_type(payload, '$."Lead_Category"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Lead_Category"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Lead_Category"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Lead_Category"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Lead_Category"') WHEN CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Lead_Category"') END AS "Lead_Category",
       CASE WHEN json_type(payload, '$."Assign_Date"') IS NULL OR json_type(payload, '$."Assign_Date"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Assign_Date"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Assign_Date"'), '') WHEN json_type(payload, '$."Assign_Date"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Assign_Date"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Assign_Date"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Assign_Date"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Assign_Date"') WHEN CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Assign_Date"') END AS "Assign_Date",
       CASE WHEN json_type(payload, '$."assignOn"') IS NULL OR json_type(payload, '$."assignOn"') = 'NULL' THEN NULL WHEN json_type(payload, '$."assignOn"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."assignOn"'), '') WHEN json_type(payload, '$."assignOn"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."assignOn"') = 'true' THEN 'true' END WHEN json_type(payload, '$."assignOn"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."assignOn"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."assignOn"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."assignOn"') WHEN CAST(json_extract(payload, '$."assignOn"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."assignOn"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."assignOn"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."assignOn"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."assignOn"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."assignOn"') END AS "assignOn",
       CASE WHEN json_type(payload, '$."assign_expOn"') IS NULL OR json_type(payload, '$."assign_expOn"') = 'NULL' THEN NULL WHEN json_type(payload, '$."assign_expOn"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."assign_expOn"'), '') WHEN json_type(payload, '$."assign_expOn"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."assign_expOn"') = 'true' THEN 'true' END WHEN json_type(payload, '$."assign_expOn"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."assign_expOn"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."assign_expOn"') WHEN CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."assign_expOn"') END AS "assign_expOn",
       CASE WHEN json_type(payload, '$."calls"') IS NULL OR json_type(payload, '$."calls"') = 'NULL' THEN NULL WHEN json_type(payload, '$."calls"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."calls"'), '') WHEN json_type(payload, '$."calls"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."calls"') = 'true' THEN 'true' END WHEN json_type(payload, '$."calls"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."calls"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."calls"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."calls"') WHEN CAST(json_extract(payload, '$."calls"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."calls"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."calls"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."calls"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."calls"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."calls"') END AS "calls",
       CASE WHEN json_type(payload, '$."Chase"') IS NULL OR json_type(payload, '$."Chase"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Chase"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Chase"'), '') WHEN json_type(payload, '$."Chase"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Chase"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Chase"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Chase"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Chase"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Chase"') WHEN CAST(json_extract(payload, '$."Chase"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Chase"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Chase"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Chase"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Chase"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Chase"') END AS "Chase",
       CASE WHEN json_type(payload, '$."callDurationAmeyo"') IS NULL OR json_type(payload, '$."callDurationAmeyo"') = 'NULL' THEN NULL WHEN json_type(payload, '$."callDurationAmeyo"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."callDurationAmeyo"'), '') WHEN json_type(payload, '$."callDurationAmeyo"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."callDurationAmeyo"') = 'true' THEN 'true' END WHEN json_type(payload, '$."callDurationAmeyo"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."callDurationAmeyo"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."callDurationAmeyo"') WHEN CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."callDurationAmeyo"') END AS "callDurationAmeyo",
       CASE WHEN json_type(payload, '$."Duration"') IS NULL OR json_type(payload, '$."Duration"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Duration"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Duration"'), '') WHEN json_type(payload, '$."Duration"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Duration"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Duration"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Duration"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Duration"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Duration"') WHEN CAST(json_extract(payload, '$."Duration"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Duration"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Duration"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Duration"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Duration"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Duration"') END AS "Duration",
       CASE WHEN json_type(payload, '$."CallDuration"') IS NULL OR json_type(payload, '$."CallDuration"') = 'NULL' THEN NULL WHEN json_type(payload, '$."CallDuration"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."CallDuration"'), '') WHEN json_type(payload, '$."CallDuration"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."CallDuration"') = 'true' THEN 'true' END WHEN json_type(payload, '$."CallDuration"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."CallDuration"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."CallDuration"') WHEN CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."CallDuration"') END AS "CallDuration"
FROM ok),
k AS (SELECT *, 'lead_' || trim(Lead_id) AS lid,
  CASE WHEN coalesce(Emp_id, assign_BD) IS NOT NULL THEN 'bd_' || trim(coalesce(Emp_id, assign_BD)) END AS bid
  FROM r WHERE Lead_id IS NOT NULL AND (CASE WHEN Assign_Date IS NOT NULL THEN TRY_CAST(regexp_replace(trim(Assign_Date), 'Z$', '') AS TIMESTAMP) IS NOT NULL WHEN assignOn IS NOT NULL THEN TRY_CAST(regexp_replace(trim(assignOn), 'Z$', '') AS TIMESTAMP) IS NOT NULL ELSE true END) AND (CASE WHEN assignOn IS NOT NULL THEN TRY_CAST(regexp_replace(trim(assignOn), 'Z$', '') AS TIMESTAMP) IS NOT NULL ELSE true END) AND (CASE WHEN assign_expOn IS NOT NULL THEN TRY_CAST(regexp_replace(trim(assign_expOn), 'Z$', '') AS TIMESTAMP) IS NOT NULL WHEN assignOn IS NOT NULL THEN TRY_CAST(regexp_replace(trim(assignOn), 'Z$', '') AS TIMESTAMP) IS NOT NULL WHEN Assign_Date IS NOT NULL THEN TRY_CAST(regexp_replace(trim(Assign_Date), 'Z$', '') AS TIMESTAMP) IS NOT NULL ELSE true END)),
c AS (SELECT *, CASE WHEN team_name IS NOT NULL THEN trim(regexp_replace(regexp_replace(trim(team_name), '^Team\s+', ''), '\s*(ATL\s*)?\((Select|AGM|ASM)\)\s*$', '')) END AS cleaned FROM k WHERE bid IS NOT NULL),
t AS (SELECT *, CASE WHEN cleaned <> '' THEN left('tl_' || regexp_replace(regexp_replace(lower(cleaned), '[^a-z0-9]+', '_', 'g'), '^_|_$', '', 'g'), 50) END AS tl FROM c),
newr AS (SELECT bid AS bd_id, arg_min(left(coalesce(Agent, employeeEmail, bid), 100), seq) AS name,
  arg_min(tl, seq) FILTER (WHERE tl IS NOT NULL) AS team_leader_id,
  arg_min_null(CASE WHEN team_name IS NOT NULL THEN left('team_' || team_name, 50) END, seq) AS team_id,
  DATE '2026-06-11' AS join_date, 'Active' AS status, CAST(0 AS DECIMAL(12,2)) AS monthly_target_revenue, 0 AS monthly_target_sales
FROM t GROUP BY bid)
SELECT s.bd_id, s.name, coalesce(s.team_leader_id, n.team_leader_id) AS team_leader_id, s.team_id, s.join_date,
       s.status, s.monthly_target_revenue, s.monthly_target_sales
FROM bds s LEFT JOIN newr n ON n.bd_id = s.bd_id
UNION ALL
SELECT * FROM newr WHERE bd_id NOT IN (SELECT bd_id FROM bds WHERE bd_id IS NOT NULL)
),
reps_txn AS (
WITH ok AS (SELECT * FROM txn_feed WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
r AS (SELECT row_number() OVER (ORDER BY landed_at, file_name, pos) AS seq, file_name, pos,
       CASE WHEN json_type(payload, '$."TxnId"') IS NULL OR json_type(payload, '$."TxnId"') = 'NULL' THEN NULL WHEN json_type(payload, '$."TxnId"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."TxnId"'), '') WHEN json_type(payload, '$."TxnId"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."TxnId"') = 'true' THEN 'true' END WHEN json_type(payload, '$."TxnId"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."TxnId"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."TxnId"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."TxnId"') WHEN CAST(json_extract(payload, '$."TxnId"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."TxnId"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."TxnId"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."TxnId"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."TxnId"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."TxnId"') END AS "TxnId",
       CASE WHEN json_type(payload, '$."sid"') IS NULL OR json_type(payload, '$."sid"') = 'NULL' THEN NULL WHEN json_type(payload, '$."sid"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."sid"'), '') WHEN json_type(payload, '$."sid"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."sid"') = 'true' THEN 'true' END WHEN json_type(payload, '$."sid"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."sid"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."sid"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."sid"') WHEN CAST(json_extract(payload, '$."sid"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."sid"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."sid"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."sid"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."sid"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."sid"') END AS "sid",
       CASE WHEN json_type(payload, '$."mobile"') IS NULL OR json_type(payload, '$."mobile"') = 'NULL' THEN NULL WHEN json_type(payload, '$."mobile"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."mobile"'), '') WHEN json_type(payload, '$."mobile"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."mobile"') = 'true' THEN 'true' END WHEN json_type(payload, '$."mobile"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."mobile"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."mobile"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."mobile"') WHEN CAST(json_extract(payload, '$."mobile"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."mobile"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."mobile"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."mobile"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."mobile"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."mobile"') END AS "mobile",
       CASE WHEN json_type(payload, '$."email"') IS NULL OR json_type(payload, '$."email"') = 'NULL' THEN NULL WHEN json_type(payload, '$."email"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."email"'), '') WHEN json_type(payload, '$."email"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."email"') = 'true' THEN 'true' END WHEN json_type(payload, '$."email"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."email"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."email"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."email"') WHEN CAST(json_extract(payload, '$."email"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."email"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."email"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."email"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."email"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."email"') END AS "email",
       CASE WHEN json_type(payload, '$."Student"') IS NULL OR json_type(payload, '$."Student"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Student"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Student"'), '') WHEN json_type(payload, '$."Student"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Student"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Student"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Student"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Student"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Student"') WHEN CAST(json_extract(payload, '$."Student"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Student"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Student"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Student"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Student"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Student"') END AS "Student",
       CASE WHEN json_type(payload, '$."source"') IS NULL OR json_type(payload, '$."source"') = 'NULL' THEN NULL WHEN json_type(payload, '$."source"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."source"'), '') WHEN json_type(payload, '$."source"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."source"') = 'true' THEN 'true' END WHEN json_type(payload, '$."source"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."source"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."source"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."source"') WHEN CAST(json_extract(payload, '$."source"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."source"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."source"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."source"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."source"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."source"') END AS "source",
       CASE WHEN json_type(payload, '$."signUpDate"') IS NULL OR json_type(payload, '$."signUpDate"') = 'NULL' THEN NULL WHEN json_type(payload, '$."signUpDate"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."signUpDate"'), '') WHEN json_type(payload, '$."signUpDate"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."signUpDate"') = 'true' THEN 'true' END WHEN json_type(payload, '$."signUpDate"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."signUpDate"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."signUpDate"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."signUpDate"') WHEN CAST(json_extract(payload, '$."signUpDate"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."signUpDate"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."signUpDate"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."signUpDate"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."signUpDate"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."signUpDate"') END AS "signUpDate",
       CASE WHEN json_type(payload, '$."AgentEmpId"') IS NULL OR json_type(payload, '$."AgentEmpId"') = 'NULL' THEN NULL WHEN json_type(payload, '$."AgentEmpId"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."AgentEmpId"'), '') WHEN json_type(payload, '$."AgentEmpId"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."AgentEmpId"') = 'true' THEN 'true' END WHEN json_type(payload, '$."AgentEmpId"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."AgentEmpId"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."AgentEmpId"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."AgentEmpId"') WHEN CAST(json_extract(payload, '$."AgentEmpId"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."AgentEmpId"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."AgentEmpId"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."AgentEmpId"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."AgentEmpId"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."AgentEmpId"') END AS "AgentEmpId",
       CASE WHEN json_type(payload, '$."Agent"') IS NULL OR json_type(payload, '$."Agent"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Agent"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Agent"'), '') WHEN json_type(payload, '$."Agent"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Agent"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Agent"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Agent"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Agent"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Agent"') WHEN CAST(json_extract(payload, '$."Agent"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Agent"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Agent"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Agent"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Agent"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Agent"') END AS "Agent",
       CASE WHEN json_type(payload, '$."Team"') IS NULL OR json_type(payload, '$."Team"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Team"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Team"'), '') WHEN json_type(payload, '$."Team"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Team"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Team"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Team"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Team"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Team"') WHEN CAST(json_extract(payload, '$."Team"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Team"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Team"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Team"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Team"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Team"') END AS "Team",
       CASE WHEN json_type(payload, '$."goalId"') IS NULL OR json_type(payload, '$."goalId"') = 'NULL' THEN NULL WHEN json_type(payload, '$."goalId"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."goalId"'), '') WHEN json_type(payload, '$."goalId"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."goalId"') = 'true' THEN 'true' END WHEN json_type(payload, '$."goalId"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."goalId"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."goalId"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."goalId"') WHEN CAST(json_extract(payload, '$."goalId"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."goalId"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."goalId"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."goalId"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."goalId"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."goalId"') END AS "goalId",
       CASE WHEN json_type(payload, '$."product"') IS NULL OR json_type(payload, '$."product"') = 'NULL' THEN NULL WHEN json_type(payload, '$."product"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."product"'), '') WHEN json_type(payload, '$."product"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."product"') = 'true' THEN 'true' END WHEN json_type(payload, '$."product"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."product"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."product"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."product"') WHEN CAST(json_extract(payload, '$."product"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."product"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."product"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."product"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."product"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."product"') END AS "product",
       CASE WHEN json_type(payload, '$."Amount"') IS NULL OR json_type(payload, '$."Amount"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Amount"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Amount"'), '') WHEN json_type(payload, '$."Amount"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Amount"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Amount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Amount"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Amount"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Amount"') WHEN CAST(json_extract(payload, '$."Amount"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Amount"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Amount"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Amount"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Amount"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Amount"') END AS "Amount",
       CASE WHEN json_type(payload, '$."netAmount"') IS NULL OR json_type(payload, '$."netAmount"') = 'NULL' THEN NULL WHEN json_type(payload, '$."netAmount"') = 'VARCHAR' THEN json_extract_string(payload, '$."netAmount"') WHEN json_type(payload, '$."netAmount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN json_type(payload, '$."netAmount"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."netAmount"') WHEN CAST(json_extract(payload, '$."netAmount"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."netAmount"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."netAmount"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."netAmount"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."netAmount"') AS DOUBLE) AS VARCHAR) END ELSE json_extract_string(payload, '$."netAmount"') END AS "netAmount",
       CASE WHEN json_type(payload, '$."paidAmount"') IS NULL OR json_type(payload, '$."paidAmount"') = 'NULL' THEN NULL WHEN json_type(payload, '$."paidAmount"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."paidAmount"'), '') WHEN json_type(payload, '$."paidAmount"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."paidAmount"') = 'true' THEN 'true' END WHEN json_type(payload, '$."paidAmount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."paidAmount"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."paidAmount"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."paidAmount"') WHEN CAST(json_extract(payload, '$."paidAmount"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."paidAmount"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."paidAmount"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."paidAmount"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."paidAmount"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."paidAmount"') END AS "paidAmount",
       CASE WHEN json_type(payload, '$."refund"') IS NULL OR json_type(payload, '$."refund"') = 'NULL' THEN NULL WHEN json_type(payload, '$."refund"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."refund"'), '') WHEN json_type(payload, '$."refund"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."refund"') = 'true' THEN 'true' END WHEN json_type(payload, '$."refund"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."refund"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."refund"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."refund"') WHEN CAST(json_extract(payload, '$."refund"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."refund"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."refund"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."refund"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."refund"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."refund"') END AS "refund",
       CASE WHEN json_type(payload, '$."status"') IS NULL OR json_type(payload, '$."status"') = 'NULL' THEN NULL WHEN json_type(payload, '$."status"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."status"'), '') WHEN json_type(payload, '$."status"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."status"') = 'true' THEN 'true' END WHEN json_type(payload, '$."status"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."status"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."status"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."status"') WHEN CAST(json_extract(payload, '$."status"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."status"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."status"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."status"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."status"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."status"') END AS "status",
       CASE WHEN json_type(payload, '$."emiId"') IS NULL OR json_type(payload, '$."emiId"') = 'NULL' THEN NULL WHEN json_type(payload, '$."emiId"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."emiId"'), '') WHEN json_type(payload, '$."emiId"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."emiId"') = 'true' THEN 'true' END WHEN json_type(payload, '$."emiId"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."emiId"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."emiId"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."emiId"') WHEN CAST(json_extract(payload, '$."emiId"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."emiId"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."emiId"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."emiId"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."emiId"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."emiId"') END AS "emiId",
       CASE WHEN json_type(payload, '$."TxnOn"') IS NULL OR json_type(payload, '$."TxnOn"') = 'NULL' THEN NULL WHEN json_type(payload, '$."TxnOn"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."TxnOn"'), '') WHEN json_type(payload, '$."TxnOn"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."TxnOn"') = 'true' THEN 'true' END WHEN json_type(payload, '$."TxnOn"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."TxnOn"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."TxnOn"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."TxnOn"') WHEN CAST(json_extract(payload, '$."TxnOn"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."TxnOn"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."TxnOn"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."TxnOn"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."TxnOn"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."TxnOn"') END AS "TxnOn",
       CASE WHEN json_type(payload, '$."date"') IS NULL OR json_type(payload, '$."date"') = 'NULL' THEN NULL WHEN json_type(payload, '$."date"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."date"'), '') WHEN json_type(payload, '$."date"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."date"') = 'true' THEN 'true' END WHEN json_type(payload, '$."date"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."date"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."date"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."date"') WHEN CAST(json_extract(payload, '$."date"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."date"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."date"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."date"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."date"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."date"') END AS "date",
       CASE WHEN json_type(payload, '$."paymentMethod"') IS NULL OR json_type(payload, '$."paymentMethod"') = 'NULL' THEN NULL WHEN json_type(payload, '$."paymentMethod"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."paymentMethod"'), '') WHEN json_type(payload, '$."paymentMethod"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."paymentMethod"') = 'true' THEN 'true' END WHEN json_type(payload, '$."paymentMethod"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."paymentMethod"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."paymentMethod"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."paymentMethod"') WHEN CAST(json_extract(payload, '$."paymentMethod"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."paymentMethod"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."paymentMethod"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."paymentMethod"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."paymentMethod"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."paymentMethod"') END AS "paymentMethod",
       CASE WHEN json_type(payload, '$."paymentMode"') IS NULL OR json_type(payload, '$."paymentMode"') = 'NULL' THEN NULL WHEN json_type(payload, '$."paymentMode"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."paymentMode"'), '') WHEN json_type(payload, '$."paymentMode"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."paymentMode"') = 'true' THEN 'true' END WHEN json_type(payload, '$."paymentMode"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."paymentMode"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."paymentMode"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."paymentMode"') WHEN CAST(json_extract(payload, '$."paymentMode"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."paymentMode"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."paymentMode"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."paymentMode"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."paymentMode"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."paymentMode"') END AS "paymentMode"
FROM ok),
k AS (SELECT *, 'bd_' || trim(AgentEmpId) AS bid FROM r WHERE AgentEmpId IS NOT NULL)
SELECT bid AS bd_id, arg_min(coalesce(Agent, bid), seq) AS name, CAST(NULL AS VARCHAR) AS team_leader_id,
  arg_min_null(CASE WHEN Team IS NOT NULL THEN 'team_' || Team END, seq) AS team_id, DATE '2026-06-11' AS join_date,
  'Active' AS status, CAST(0 AS DECIMAL(12,2)) AS monthly_target_revenue, 0 AS monthly_target_sales
FROM k WHERE bid NOT IN (SELECT bd_id FROM bds WHERE bd_id IS NOT NULL) GROUP BY bid
),
leads_crm AS (
WITH ok AS (SELECT * FROM crm_feed WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
r AS (SELECT row_number() OVER (ORDER BY landed_at, file_name, pos) AS seq, file_name, pos,
       CASE WHEN json_type(payload, '$."Lead_id"') IS NULL OR json_type(payload, '$."Lead_id"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Lead_id"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Lead_id"'), '') WHEN json_type(payload, '$."Lead_id"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Lead_id"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Lead_id"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Lead_id"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Lead_id"') WHEN CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Lead_id"') END AS "Lead_id",
       CASE WHEN json_type(payload, '$."Emp_id"') IS NULL OR json_type(payload, '$."Emp_id"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Emp_id"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Emp_id"'), '') WHEN json_type(payload, '$."Emp_id"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Emp_id"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Emp_id"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Emp_id"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Emp_id"') WHEN CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Emp_id"') END AS "Emp_id",
       CASE WHEN json_type(payload, '$."assign_BD"') IS NULL OR json_type(payload, '$."assign_BD"') = 'NULL' THEN NULL WHEN json_type(payload, '$."assign_BD"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."assign_BD"'), '') WHEN json_type(payload, '$."assign_BD"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."assign_BD"') = 'true' THEN 'true' END WHEN json_type(payload, '$."assign_BD"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."assign_BD"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."assign_BD"') WHEN CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."assign_BD"') END AS "assign_BD",
       CASE WHEN json_type(payload, '$."Agent"') IS NULL OR json_type(payload, '$."Agent"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Agent"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Agent"'), '') WHEN json_type(payload, '$."Agent"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Agent"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Agent"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Agent"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Agent"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Agent"') WHEN CAST(json_extract(payload, '$."Agent"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Agent"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Agent"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Agent"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Agent"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Agent"') END AS "Agent",
       CASE WHEN json_type(payload, '$."employeeEmail"') IS NULL OR json_type(payload, '$."employeeEmail"') = 'NULL' THEN NULL WHEN json_type(payload, '$."employeeEmail"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."employeeEmail"'), '') WHEN json_type(payload, '$."employeeEmail"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."employeeEmail"') = 'true' THEN 'true' END WHEN json_type(payload, '$."employeeEmail"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."employeeEmail"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."employeeEmail"') WHEN CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."employeeEmail"') END AS "employeeEmail",
       CASE WHEN json_type(payload, '$."team_name"') IS NULL OR json_type(payload, '$."team_name"') = 'NULL' THEN NULL WHEN json_type(payload, '$."team_name"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."team_name"'), '') WHEN json_type(payload, '$."team_name"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."team_name"') = 'true' THEN 'true' END WHEN json_type(payload, '$."team_name"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."team_name"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."team_name"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."team_name"') WHEN CAST(json_extract(payload, '$."team_name"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."team_name"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."team_name"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."team_name"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."team_name"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."team_name"') END AS "team_name",
       CASE WHEN json_type(payload, '$."sources"') IS NULL OR json_type(payload, '$."sources"') = 'NULL' THEN NULL WHEN json_type(payload, '$."sources"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."sources"'), '') WHEN json_type(payload, '$."sources"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."sources"') = 'true' THEN 'true' END WHEN json_type(payload, '$."sources"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."sources"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."sources"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."sources"') WHEN CAST(json_extract(payload, '$."sources"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."sources"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."sources"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."sources"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."sources"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."sources"') END AS "sources",
       CASE WHEN json_type(payload, '$."source_tag"') IS NULL OR json_type(payload, '$."source_tag"') = 'NULL' THEN NULL WHEN json_type(payload, '$."source_tag"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."source_tag"'), '') WHEN json_type(payload, '$."source_tag"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."source_tag"') = 'true' THEN 'true' END WHEN json_type(payload, '$."source_tag"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."source_tag"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."source_tag"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."source_tag"') WHEN CAST(json_extract(payload, '$."source_tag"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."source_tag"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."source_tag"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."source_tag"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."source_tag"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."source_tag"') END AS "source_tag",
       CASE WHEN json_type(payload, '$."stage"') IS NULL OR json_type(payload, '$."stage"') = 'NULL' THEN NULL WHEN json_type(payload, '$."stage"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."stage"'), '') WHEN json_type(payload, '$."stage"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."stage"') = 'true' THEN 'true' END WHEN json_type(payload, '$."stage"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."stage"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."stage"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."stage"') WHEN CAST(json_extract(payload, '$."stage"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."stage"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."stage"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."stage"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."stage"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."stage"') END AS "stage",
       CASE WHEN json_type(payload, '$."Open_Closed"') IS NULL OR json_type(payload, '$."Open_Closed"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Open_Closed"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Open_Closed"'), '') WHEN json_type(payload, '$."Open_Closed"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Open_Closed"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Open_Closed"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Open_Closed"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Open_Closed"') WHEN CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Open_Closed"') END AS "Open_Closed",
       CASE WHEN json_type(payload, '$."currentStatus"') IS NULL OR json_type(payload, '$."currentStatus"') = 'NULL' THEN NULL WHEN json_type(payload, '$."currentStatus"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."currentStatus"'), '') WHEN json_type(payload, '$."currentStatus"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."currentStatus"') = 'true' THEN 'true' END WHEN json_type(payload, '$."currentStatus"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."currentStatus"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."currentStatus"') WHEN CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."currentStatus"') END AS "currentStatus",
       CASE WHEN json_type(payload, '$."lastCallStatus"') IS NULL OR json_type(payload, '$."lastCallStatus"') = 'NULL' THEN NULL WHEN json_type(payload, '$."lastCallStatus"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."lastCallStatus"'), '') WHEN json_type(payload, '$."lastCallStatus"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."lastCallStatus"') = 'true' THEN 'true' END WHEN json_type(payload, '$."lastCallStatus"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."lastCallStatus"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."lastCallStatus"') WHEN CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."lastCallStatus"') END AS "lastCallStatus",
       CASE WHEN json_type(payload, '$."Sale_Number"') IS NULL OR json_type(payload, '$."Sale_Number"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Sale_Number"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Sale_Number"'), '') WHEN json_type(payload, '$."Sale_Number"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Sale_Number"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Sale_Number"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Sale_Number"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Sale_Number"') WHEN CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Sale_Number"') END AS "Sale_Number",
       CASE WHEN json_type(payload, '$."Sale_Amount"') IS NULL OR json_type(payload, '$."Sale_Amount"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Sale_Amount"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Sale_Amount"'), '') WHEN json_type(payload, '$."Sale_Amount"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Sale_Amount"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Sale_Amount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Sale_Amount"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Sale_Amount"') WHEN CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Sale_Amount"') END AS "Sale_Amount",
       CASE WHEN json_type(payload, '$."lead_Mobile"') IS NULL OR json_type(payload, '$."lead_Mobile"') = 'NULL' THEN NULL WHEN json_type(payload, '$."lead_Mobile"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."lead_Mobile"'), '') WHEN json_type(payload, '$."lead_Mobile"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."lead_Mobile"') = 'true' THEN 'true' END WHEN json_type(payload, '$."lead_Mobile"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."lead_Mobile"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."lead_Mobile"') WHEN CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."lead_Mobile"') END AS "lead_Mobile",
       CASE WHEN json_type(payload, '$."lead_email"') IS NULL OR json_type(payload, '$."lead_email"') = 'NULL' THEN NULL WHEN json_type(payload, '$."lead_email"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."lead_email"'), '') WHEN json_type(payload, '$."lead_email"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."lead_email"') = 'true' THEN 'true' END WHEN json_type(payload, '$."lead_email"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."lead_email"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."lead_email"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."lead_email"') WHEN CAST(json_extract(payload, '$."lead_email"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."lead_email"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."lead_email"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."lead_email"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."lead_email"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."lead_email"') END AS "lead_email",
       CASE WHEN json_type(payload, '$."lead_name"') IS NULL OR json_type(payload, '$."lead_name"') = 'NULL' THEN NULL WHEN json_type(payload, '$."lead_name"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."lead_name"'), '') WHEN json_type(payload, '$."lead_name"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."lead_name"') = 'true' THEN 'true' END WHEN json_type(payload, '$."lead_name"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."lead_name"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."lead_name"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."lead_name"') WHEN CAST(json_extract(payload, '$."lead_name"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."lead_name"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."lead_name"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."lead_name"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."lead_name"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."lead_name"') END AS "lead_name",
       CASE WHEN json_type(payload, '$."State"') IS NULL OR json_type(payload, '$."State"') = 'NULL' THEN NULL WHEN json_type(payload, '$."State"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."State"'), '') WHEN json_type(payload, '$."State"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."State"') = 'true' THEN 'true' END WHEN json_type(payload, '$."State"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."State"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."State"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."State"') WHEN CAST(json_extract(payload, '$."State"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."State"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."State"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."State"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."State"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."State"') END AS "State",
       CASE WHEN json_type(payload, '$."Lead_Category"') IS NULL OR json_type(payload, '$."Lead_Category"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Lead_Category"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Lead_Category"'), '') WHEN json_type(payload, '$."Lead_Category"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Lead_Category"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Lead_Category"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Lead_Category"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Lead_Category"') WHEN CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Lead_Category"') END AS "Lead_Category",
       CASE WHEN json_type(payload, '$."Assign_Date"') IS NULL OR json_type(payload, '$."Assign_Date"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Assign_Date"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Assign_Date"'), '') WHEN json_type(payload, '$."Assign_Date"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Assign_Date"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Assign_Date"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Assign_Date"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Assign_Date"') WHEN CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Assign_Date"') END AS "Assign_Date",
       CASE WHEN json_type(payload, '$."assignOn"') IS NULL OR json_type(payload, '$."assignOn"') = 'NULL' THEN NULL WHEN json_type(payload, '$."assignOn"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."assignOn"'), '') WHEN json_type(payload, '$."assignOn"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."assignOn"') = 'true' THEN 'true' END WHEN json_type(payload, '$."assignOn"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."assignOn"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."assignOn"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."assignOn"') WHEN CAST(json_extract(payload, '$."assignOn"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."assignOn"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."assignOn"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."assignOn"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."assignOn"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."assignOn"') END AS "assignOn",
       CASE WHEN json_type(payload, '$."assign_expOn"') IS NULL OR json_type(payload, '$."assign_expOn"') = 'NULL' THEN NULL WHEN json_type(payload, '$."assign_expOn"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."assign_expOn"'), '') WHEN json_type(payload, '$."assign_expOn"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."assign_expOn"') = 'true' THEN 'true' END WHEN json_type(payload, '$."assign_expOn"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."assign_expOn"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."assign_expOn"') WHEN CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."assign_expOn"') END AS "assign_expOn",
       CASE WHEN json_type(payload, '$."calls"') IS NULL OR json_type(payload, '$."calls"') = 'NULL' THEN NULL WHEN json_type(payload, '$."calls"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."calls"'), '') WHEN json_type(payload, '$."calls"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."calls"') = 'true' THEN 'true' END WHEN json_type(payload, '$."calls"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."calls"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."calls"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."calls"') WHEN CAST(json_extract(payload, '$."calls"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."calls"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."calls"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."calls"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."calls"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."calls"') END AS "calls",
       CASE WHEN json_type(payload, '$."Chase"') IS NULL OR json_type(payload, '$."Chase"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Chase"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Chase"'), '') WHEN json_type(payload, '$."Chase"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Chase"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Chase"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Chase"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Chase"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Chase"') WHEN CAST(json_extract(payload, '$."Chase"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Chase"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Chase"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Chase"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Chase"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Chase"') END AS "Chase",
       CASE WHEN json_type(payload, '$."callDurationAmeyo"') IS NULL OR json_type(payload, '$."callDurationAmeyo"') = 'NULL' THEN NULL WHEN json_type(payload, '$."callDurationAmeyo"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."callDurationAmeyo"'), '') WHEN json_type(payload, '$."callDurationAmeyo"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."callDurationAmeyo"') = 'true' THEN 'true' END WHEN json_type(payload, '$."callDurationAmeyo"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."callDurationAmeyo"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."callDurationAmeyo"') WHEN CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."callDurationAmeyo"') END AS "callDurationAmeyo",
       CASE WHEN json_type(payload, '$."Duration"') IS NULL OR json_type(payload, '$."Duration"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Duration"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Duration"'), '') WHEN json_type(payload, '$."Duration"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Duration"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Duration"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Duration"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Duration"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Duration"') WHEN CAST(json_extract(payload, '$."Duration"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Duration"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Duration"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Duration"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Duration"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Duration"') END AS "Duration",
       CASE WHEN json_type(payload, '$."CallDuration"') IS NULL OR json_type(payload, '$."CallDuration"') = 'NULL' THEN NULL WHEN json_type(payload, '$."CallDuration"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."CallDuration"'), '') WHEN json_type(payload, '$."CallDuration"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."CallDuration"') = 'true' THEN 'true' END WHEN json_type(payload, '$."CallDuration"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."CallDuration"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."CallDuration"') WHEN CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."CallDuration"') END AS "CallDuration"
FROM ok),
b AS (SELECT seq, 'lead_' || trim(Lead_id) AS lead_id, left(lead_Mobile, 15) AS phone_normalized, left(Lead_id, 50) AS crm_id,
  left(lead_email, 100) AS email, left(lead_name, 100) AS name, CASE WHEN json_valid(sources) AND json_type(sources) = 'ARRAY' AND json_type(sources, '$[0]') = 'VARCHAR' THEN nullif(left(json_extract_string(sources, '$[0]'), 50), '') ELSE left(coalesce(source_tag, 'Unknown'), 50) END AS source, CAST(NULL AS VARCHAR) AS campaign_id,
  left(State, 50) AS state, left(coalesce(Lead_Category, 'Fresh'), 50) AS category,
  CASE WHEN coalesce(Emp_id, assign_BD) IS NOT NULL THEN 'bd_' || trim(coalesce(Emp_id, assign_BD)) END AS assigned_bd_id,
  CASE WHEN Assign_Date IS NOT NULL THEN TRY_CAST(regexp_replace(trim(Assign_Date), 'Z$', '') AS TIMESTAMP) WHEN assignOn IS NOT NULL THEN TRY_CAST(regexp_replace(trim(assignOn), 'Z$', '') AS TIMESTAMP) ELSE TIMESTAMP '2026-06-11 20:00:00' END AS assigned_date, CASE WHEN Sale_Number IS NOT NULL THEN 'Converted' WHEN trim(coalesce(Open_Closed, '')) = 'Closed' THEN 'Lost' WHEN regexp_matches(coalesce(stage, ''), '(?i)follow.?up required|interested|promise.?to.?pay|high intent|sales.?done') OR lower(coalesce(currentStatus, '')) = 'interested' THEN 'Interested' WHEN Sale_Amount IS NOT NULL THEN 'Proposal' ELSE 'Open' END AS status, CASE WHEN regexp_matches(coalesce(stage, ''), '(?i)promise.?to.?pay|high intent|interested|sales.?done') OR regexp_matches(coalesce(currentStatus, ''), '(?i)promise.?to.?pay|high intent|interested') THEN 'Hot' WHEN regexp_matches(coalesce(stage, ''), '(?i)follow.?up required|call back later') THEN 'Warm' ELSE 'Cold' END AS temperature,
  TRY_CAST(regexp_replace(trim(assignOn), 'Z$', '') AS TIMESTAMP) AS last_call_date, CASE WHEN assignOn IS NOT NULL THEN TRY_CAST(regexp_replace(trim(assignOn), 'Z$', '') AS TIMESTAMP) ELSE TIMESTAMP '2026-06-11 20:00:00' END AS last_crm_update, CASE WHEN Assign_Date IS NOT NULL THEN TRY_CAST(regexp_replace(trim(Assign_Date), 'Z$', '') AS TIMESTAMP) WHEN assignOn IS NOT NULL THEN TRY_CAST(regexp_replace(trim(assignOn), 'Z$', '') AS TIMESTAMP) ELSE TIMESTAMP '2026-06-11 20:00:00' END AS created_at
FROM r WHERE Lead_id IS NOT NULL AND (CASE WHEN assign_expOn IS NOT NULL THEN TRY_CAST(regexp_replace(trim(assign_expOn), 'Z$', '') AS TIMESTAMP) IS NOT NULL WHEN assignOn IS NOT NULL THEN TRY_CAST(regexp_replace(trim(assignOn), 'Z$', '') AS TIMESTAMP) IS NOT NULL WHEN Assign_Date IS NOT NULL THEN TRY_CAST(regexp_replace(trim(Assign_Date), 'Z$', '') AS TIMESTAMP) IS NOT NULL ELSE true END) AND (CASE WHEN Assign_Date IS NOT NULL THEN TRY_CAST(regexp_replace(trim(Assign_Date), 'Z$', '') AS TIMESTAMP) IS NOT NULL WHEN assignOn IS NOT NULL THEN TRY_CAST(regexp_replace(trim(assignOn), 'Z$', '') AS TIMESTAMP) IS NOT NULL ELSE true END) AND (assignOn IS NULL OR TRY_CAST(regexp_replace(trim(assignOn), 'Z$', '') AS TIMESTAMP) IS NOT NULL)),
k AS (SELECT lead_id,
  arg_min_null(phone_normalized, seq) AS phone_normalized,
  arg_min_null(crm_id, seq) AS crm_id,
  arg_min_null(email, seq) AS email,
  arg_min_null(name, seq) AS name,
  arg_min_null(source, seq) AS source,
  arg_min_null(campaign_id, seq) AS campaign_id,
  arg_min_null(assigned_date, seq) AS assigned_date,
  arg_min_null(created_at, seq) AS created_at,
  arg_max_null(status, seq) AS status,
  arg_max_null(temperature, seq) AS temperature,
  arg_max_null(assigned_bd_id, seq) AS assigned_bd_id,
  arg_max_null(last_call_date, seq) AS last_call_date,
  arg_max_null(last_crm_update, seq) AS last_crm_update,
  arg_max_null(category, seq) AS category,
  arg_max_null(state, seq) AS state
  FROM b GROUP BY lead_id)
SELECT s.lead_id, s.phone_normalized, s.crm_id, s.email, s.name, s.source, s.campaign_id, CASE WHEN k.lead_id IS NOT NULL THEN k.state ELSE s.state END AS state, CASE WHEN k.lead_id IS NOT NULL THEN k.category ELSE s.category END AS category, CASE WHEN k.lead_id IS NOT NULL THEN k.assigned_bd_id ELSE s.assigned_bd_id END AS assigned_bd_id, s.assigned_date, CASE WHEN k.lead_id IS NOT NULL THEN k.status ELSE s.status END AS status, CASE WHEN k.lead_id IS NOT NULL THEN k.temperature ELSE s.temperature END AS temperature, CASE WHEN k.lead_id IS NOT NULL THEN k.last_call_date ELSE s.last_call_date END AS last_call_date, CASE WHEN k.lead_id IS NOT NULL THEN k.last_crm_update ELSE s.last_crm_update END AS last_crm_update, s.created_at
FROM leads s LEFT JOIN k ON k.lead_id = s.lead_id
UNION ALL
SELECT k.lead_id, k.phone_normalized, k.crm_id, k.email, k.name, k.source, k.campaign_id, k.state, k.category, k.assigned_bd_id, k.assigned_date, k.status, k.temperature, k.last_call_date, k.last_crm_update, k.created_at
FROM k WHERE k.lead_id NOT IN (SELECT lead_id FROM leads WHERE lead_id IS NOT NULL)
),
leads_txn AS (
WITH ok AS (SELECT * FROM txn_feed WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
r AS (SELECT row_number() OVER (ORDER BY landed_at, file_name, pos) AS seq, file_name, pos,
       CASE WHEN json_type(payload, '$."TxnId"') IS NULL OR json_type(payload, '$."TxnId"') = 'NULL' THEN NULL WHEN json_type(payload, '$."TxnId"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."TxnId"'), '') WHEN json_type(payload, '$."TxnId"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."TxnId"') = 'true' THEN 'true' END WHEN json_type(payload, '$."TxnId"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."TxnId"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."TxnId"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."TxnId"') WHEN CAST(json_extract(payload, '$."TxnId"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."TxnId"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."TxnId"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."TxnId"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."TxnId"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."TxnId"') END AS "TxnId",
       CASE WHEN json_type(payload, '$."sid"') IS NULL OR json_type(payload, '$."sid"') = 'NULL' THEN NULL WHEN json_type(payload, '$."sid"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."sid"'), '') WHEN json_type(payload, '$."sid"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."sid"') = 'true' THEN 'true' END WHEN json_type(payload, '$."sid"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."sid"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."sid"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."sid"') WHEN CAST(json_extract(payload, '$."sid"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."sid"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."sid"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."sid"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."sid"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."sid"') END AS "sid",
       CASE WHEN json_type(payload, '$."mobile"') IS NULL OR json_type(payload, '$."mobile"') = 'NULL' THEN NULL WHEN json_type(payload, '$."mobile"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."mobile"'), '') WHEN json_type(payload, '$."mobile"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."mobile"') = 'true' THEN 'true' END WHEN json_type(payload, '$."mobile"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."mobile"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."mobile"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."mobile"') WHEN CAST(json_extract(payload, '$."mobile"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."mobile"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."mobile"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."mobile"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."mobile"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."mobile"') END AS "mobile",
       CASE WHEN json_type(payload, '$."email"') IS NULL OR json_type(payload, '$."email"') = 'NULL' THEN NULL WHEN json_type(payload, '$."email"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."email"'), '') WHEN json_type(payload, '$."email"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."email"') = 'true' THEN 'true' END WHEN json_type(payload, '$."email"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."email"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."email"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."email"') WHEN CAST(json_extract(payload, '$."email"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."email"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."email"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."email"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."email"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."email"') END AS "email",
       CASE WHEN json_type(payload, '$."Student"') IS NULL OR json_type(payload, '$."Student"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Student"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Student"'), '') WHEN json_type(payload, '$."Student"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Student"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Student"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Student"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Student"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Student"') WHEN CAST(json_extract(payload, '$."Student"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Student"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Student"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Student"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Student"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Student"') END AS "Student",
       CASE WHEN json_type(payload, '$."source"') IS NULL OR json_type(payload, '$."source"') = 'NULL' THEN NULL WHEN json_type(payload, '$."source"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."source"'), '') WHEN json_type(payload, '$."source"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."source"') = 'true' THEN 'true' END WHEN json_type(payload, '$."source"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."source"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."source"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."source"') WHEN CAST(json_extract(payload, '$."source"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."source"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."source"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."source"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."source"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."source"') END AS "source",
       CASE WHEN json_type(payload, '$."signUpDate"') IS NULL OR json_type(payload, '$."signUpDate"') = 'NULL' THEN NULL WHEN json_type(payload, '$."signUpDate"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."signUpDate"'), '') WHEN json_type(payload, '$."signUpDate"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."signUpDate"') = 'true' THEN 'true' END WHEN json_type(payload, '$."signUpDate"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."signUpDate"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."signUpDate"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."signUpDate"') WHEN CAST(json_extract(payload, '$."signUpDate"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."signUpDate"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."signUpDate"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."signUpDate"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."signUpDate"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."signUpDate"') END AS "signUpDate",
       CASE WHEN json_type(payload, '$."AgentEmpId"') IS NULL OR json_type(payload, '$."AgentEmpId"') = 'NULL' THEN NULL WHEN json_type(payload, '$."AgentEmpId"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."AgentEmpId"'), '') WHEN json_type(payload, '$."AgentEmpId"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."AgentEmpId"') = 'true' THEN 'true' END WHEN json_type(payload, '$."AgentEmpId"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."AgentEmpId"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."AgentEmpId"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."AgentEmpId"') WHEN CAST(json_extract(payload, '$."AgentEmpId"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."AgentEmpId"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."AgentEmpId"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."AgentEmpId"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."AgentEmpId"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."AgentEmpId"') END AS "AgentEmpId",
       CASE WHEN json_type(payload, '$."Agent"') IS NULL OR json_type(payload, '$."Agent"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Agent"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Agent"'), '') WHEN json_type(payload, '$."Agent"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Agent"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Agent"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Agent"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Agent"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Agent"') WHEN CAST(json_extract(payload, '$."Agent"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Agent"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Agent"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Agent"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Agent"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Agent"') END AS "Agent",
       CASE WHEN json_type(payload, '$."Team"') IS NULL OR json_type(payload, '$."Team"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Team"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Team"'), '') WHEN json_type(payload, '$."Team"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Team"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Team"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Team"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Team"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Team"') WHEN CAST(json_extract(payload, '$."Team"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Team"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Team"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Team"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Team"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Team"') END AS "Team",
       CASE WHEN json_type(payload, '$."goalId"') IS NULL OR json_type(payload, '$."goalId"') = 'NULL' THEN NULL WHEN json_type(payload, '$."goalId"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."goalId"'), '') WHEN json_type(payload, '$."goalId"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."goalId"') = 'true' THEN 'true' END WHEN json_type(payload, '$."goalId"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."goalId"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."goalId"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."goalId"') WHEN CAST(json_extract(payload, '$."goalId"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."goalId"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."goalId"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."goalId"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."goalId"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."goalId"') END AS "goalId",
       CASE WHEN json_type(payload, '$."product"') IS NULL OR json_type(payload, '$."product"') = 'NULL' THEN NULL WHEN json_type(payload, '$."product"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."product"'), '') WHEN json_type(payload, '$."product"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."product"') = 'true' THEN 'true' END WHEN json_type(payload, '$."product"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."product"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."product"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."product"') WHEN CAST(json_extract(payload, '$."product"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."product"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."product"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."product"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."product"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."product"') END AS "product",
       CASE WHEN json_type(payload, '$."Amount"') IS NULL OR json_type(payload, '$."Amount"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Amount"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Amount"'), '') WHEN json_type(payload, '$."Amount"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Amount"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Amount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Amount"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Amount"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Amount"') WHEN CAST(json_extract(payload, '$."Amount"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Amount"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Amount"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Amount"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Amount"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Amount"') END AS "Amount",
       CASE WHEN json_type(payload, '$."netAmount"') IS NULL OR json_type(payload, '$."netAmount"') = 'NULL' THEN NULL WHEN json_type(payload, '$."netAmount"') = 'VARCHAR' THEN json_extract_string(payload, '$."netAmount"') WHEN json_type(payload, '$."netAmount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN json_type(payload, '$."netAmount"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."netAmount"') WHEN CAST(json_extract(payload, '$."netAmount"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."netAmount"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."netAmount"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."netAmount"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."netAmount"') AS DOUBLE) AS VARCHAR) END ELSE json_extract_string(payload, '$."netAmount"') END AS "netAmount",
       CASE WHEN json_type(payload, '$."paidAmount"') IS NULL OR json_type(payload, '$."paidAmount"') = 'NULL' THEN NULL WHEN json_type(payload, '$."paidAmount"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."paidAmount"'), '') WHEN json_type(payload, '$."paidAmount"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."paidAmount"') = 'true' THEN 'true' END WHEN json_type(payload, '$."paidAmount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."paidAmount"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."paidAmount"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."paidAmount"') WHEN CAST(json_extract(payload, '$."paidAmount"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."paidAmount"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."paidAmount"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."paidAmount"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."paidAmount"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."paidAmount"') END AS "paidAmount",
       CASE WHEN json_type(payload, '$."refund"') IS NULL OR json_type(payload, '$."refund"') = 'NULL' THEN NULL WHEN json_type(payload, '$."refund"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."refund"'), '') WHEN json_type(payload, '$."refund"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."refund"') = 'true' THEN 'true' END WHEN json_type(payload, '$."refund"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."refund"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."refund"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."refund"') WHEN CAST(json_extract(payload, '$."refund"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."refund"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."refund"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."refund"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."refund"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."refund"') END AS "refund",
       CASE WHEN json_type(payload, '$."status"') IS NULL OR json_type(payload, '$."status"') = 'NULL' THEN NULL WHEN json_type(payload, '$."status"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."status"'), '') WHEN json_type(payload, '$."status"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."status"') = 'true' THEN 'true' END WHEN json_type(payload, '$."status"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."status"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."status"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."status"') WHEN CAST(json_extract(payload, '$."status"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."status"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."status"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."status"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."status"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."status"') END AS "status",
       CASE WHEN json_type(payload, '$."emiId"') IS NULL OR json_type(payload, '$."emiId"') = 'NULL' THEN NULL WHEN json_type(payload, '$."emiId"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."emiId"'), '') WHEN json_type(payload, '$."emiId"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."emiId"') = 'true' THEN 'true' END WHEN json_type(payload, '$."emiId"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."emiId"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."emiId"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."emiId"') WHEN CAST(json_extract(payload, '$."emiId"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."emiId"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."emiId"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."emiId"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."emiId"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."emiId"') END AS "emiId",
       CASE WHEN json_type(payload, '$."TxnOn"') IS NULL OR json_type(payload, '$."TxnOn"') = 'NULL' THEN NULL WHEN json_type(payload, '$."TxnOn"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."TxnOn"'), '') WHEN json_type(payload, '$."TxnOn"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."TxnOn"') = 'true' THEN 'true' END WHEN json_type(payload, '$."TxnOn"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."TxnOn"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."TxnOn"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."TxnOn"') WHEN CAST(json_extract(payload, '$."TxnOn"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."TxnOn"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."TxnOn"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."TxnOn"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."TxnOn"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."TxnOn"') END AS "TxnOn",
       CASE WHEN json_type(payload, '$."date"') IS NULL OR json_type(payload, '$."date"') = 'NULL' THEN NULL WHEN json_type(payload, '$."date"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."date"'), '') WHEN json_type(payload, '$."date"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."date"') = 'true' THEN 'true' END WHEN json_type(payload, '$."date"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."date"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."date"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."date"') WHEN CAST(json_extract(payload, '$."date"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."date"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."date"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."date"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."date"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."date"') END AS "date",
       CASE WHEN json_type(payload, '$."paymentMethod"') IS NULL OR json_type(payload, '$."paymentMethod"') = 'NULL' THEN NULL WHEN json_type(payload, '$."paymentMethod"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."paymentMethod"'), '') WHEN json_type(payload, '$."paymentMethod"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."paymentMethod"') = 'true' THEN 'true' END WHEN json_type(payload, '$."paymentMethod"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."paymentMethod"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."paymentMethod"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."paymentMethod"') WHEN CAST(json_extract(payload, '$."paymentMethod"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."paymentMethod"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."paymentMethod"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."paymentMethod"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."paymentMethod"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."paymentMethod"') END AS "paymentMethod",
       CASE WHEN json_type(payload, '$."paymentMode"') IS NULL OR json_type(payload, '$."paymentMode"') = 'NULL' THEN NULL WHEN json_type(payload, '$."paymentMode"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."paymentMode"'), '') WHEN json_type(payload, '$."paymentMode"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."paymentMode"') = 'true' THEN 'true' END WHEN json_type(payload, '$."paymentMode"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."paymentMode"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."paymentMode"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."paymentMode"') WHEN CAST(json_extract(payload, '$."paymentMode"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."paymentMode"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."paymentMode"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."paymentMode"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."paymentMode"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."paymentMode"') END AS "paymentMode"
FROM ok),
k AS (SELECT *, CASE WHEN sid IS NOT NULL THEN 'lead_' || trim(sid) WHEN mobile IS NOT NULL THEN 'lead_m' || mobile END AS lid,
             CASE WHEN AgentEmpId IS NOT NULL THEN 'bd_' || trim(AgentEmpId) END AS bid FROM r),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lid ORDER BY seq) AS n FROM k WHERE lid IS NOT NULL) WHERE n = 1)
SELECT lid AS lead_id, mobile AS phone_normalized, coalesce(sid, '') AS crm_id, email, Student AS name,
  coalesce(source, 'Unknown') AS source, CAST(NULL AS VARCHAR) AS campaign_id, CAST(NULL AS VARCHAR) AS state, 'Fresh' AS category,
  bid AS assigned_bd_id, CASE WHEN signUpDate IS NOT NULL THEN TRY_CAST(regexp_replace(trim(signUpDate), 'Z$', '') AS TIMESTAMP) WHEN TxnOn IS NOT NULL THEN TRY_CAST(regexp_replace(trim(TxnOn), 'Z$', '') AS TIMESTAMP) ELSE TIMESTAMP '2026-06-11 20:00:00' END AS assigned_date, 'Converted' AS status, 'Warm' AS temperature,
  TRY_CAST(regexp_replace(trim(TxnOn), 'Z$', '') AS TIMESTAMP) AS last_call_date, TRY_CAST(regexp_replace(trim(TxnOn), 'Z$', '') AS TIMESTAMP) AS last_crm_update, CASE WHEN signUpDate IS NOT NULL THEN TRY_CAST(regexp_replace(trim(signUpDate), 'Z$', '') AS TIMESTAMP) WHEN TxnOn IS NOT NULL THEN TRY_CAST(regexp_replace(trim(TxnOn), 'Z$', '') AS TIMESTAMP) ELSE TIMESTAMP '2026-06-11 20:00:00' END AS created_at
FROM f WHERE lid NOT IN (SELECT lead_id FROM leads WHERE lead_id IS NOT NULL)
),
calls_m AS (
WITH ok AS (SELECT * FROM crm_feed WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
r AS (SELECT row_number() OVER (ORDER BY landed_at, file_name, pos) AS seq, file_name, pos,
       CASE WHEN json_type(payload, '$."Lead_id"') IS NULL OR json_type(payload, '$."Lead_id"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Lead_id"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Lead_id"'), '') WHEN json_type(payload, '$."Lead_id"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Lead_id"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Lead_id"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Lead_id"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Lead_id"') WHEN CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Lead_id"') END AS "Lead_id",
       CASE WHEN json_type(payload, '$."Emp_id"') IS NULL OR json_type(payload, '$."Emp_id"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Emp_id"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Emp_id"'), '') WHEN json_type(payload, '$."Emp_id"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Emp_id"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Emp_id"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Emp_id"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Emp_id"') WHEN CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Emp_id"') END AS "Emp_id",
       CASE WHEN json_type(payload, '$."assign_BD"') IS NULL OR json_type(payload, '$."assign_BD"') = 'NULL' THEN NULL WHEN json_type(payload, '$."assign_BD"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."assign_BD"'), '') WHEN json_type(payload, '$."assign_BD"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."assign_BD"') = 'true' THEN 'true' END WHEN json_type(payload, '$."assign_BD"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."assign_BD"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."assign_BD"') WHEN CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."assign_BD"') END AS "assign_BD",
       CASE WHEN json_type(payload, '$."Agent"') IS NULL OR json_type(payload, '$."Agent"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Agent"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Agent"'), '') WHEN json_type(payload, '$."Agent"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Agent"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Agent"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Agent"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Agent"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Agent"') WHEN CAST(json_extract(payload, '$."Agent"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Agent"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Agent"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Agent"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Agent"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Agent"') END AS "Agent",
       CASE WHEN json_type(payload, '$."employeeEmail"') IS NULL OR json_type(payload, '$."employeeEmail"') = 'NULL' THEN NULL WHEN json_type(payload, '$."employeeEmail"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."employeeEmail"'), '') WHEN json_type(payload, '$."employeeEmail"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."employeeEmail"') = 'true' THEN 'true' END WHEN json_type(payload, '$."employeeEmail"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."employeeEmail"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."employeeEmail"') WHEN CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."employeeEmail"') END AS "employeeEmail",
       CASE WHEN json_type(payload, '$."team_name"') IS NULL OR json_type(payload, '$."team_name"') = 'NULL' THEN NULL WHEN json_type(payload, '$."team_name"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."team_name"'), '') WHEN json_type(payload, '$."team_name"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."team_name"') = 'true' THEN 'true' END WHEN json_type(payload, '$."team_name"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."team_name"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."team_name"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."team_name"') WHEN CAST(json_extract(payload, '$."team_name"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."team_name"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."team_name"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."team_name"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."team_name"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."team_name"') END AS "team_name",
       CASE WHEN json_type(payload, '$."sources"') IS NULL OR json_type(payload, '$."sources"') = 'NULL' THEN NULL WHEN json_type(payload, '$."sources"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."sources"'), '') WHEN json_type(payload, '$."sources"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."sources"') = 'true' THEN 'true' END WHEN json_type(payload, '$."sources"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."sources"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."sources"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."sources"') WHEN CAST(json_extract(payload, '$."sources"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."sources"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."sources"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."sources"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."sources"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."sources"') END AS "sources",
       CASE WHEN json_type(payload, '$."source_tag"') IS NULL OR json_type(payload, '$."source_tag"') = 'NULL' THEN NULL WHEN json_type(payload, '$."source_tag"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."source_tag"'), '') WHEN json_type(payload, '$."source_tag"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."source_tag"') = 'true' THEN 'true' END WHEN json_type(payload, '$."source_tag"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."source_tag"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."source_tag"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."source_tag"') WHEN CAST(json_extract(payload, '$."source_tag"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."source_tag"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."source_tag"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."source_tag"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."source_tag"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."source_tag"') END AS "source_tag",
       CASE WHEN json_type(payload, '$."stage"') IS NULL OR json_type(payload, '$."stage"') = 'NULL' THEN NULL WHEN json_type(payload, '$."stage"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."stage"'), '') WHEN json_type(payload, '$."stage"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."stage"') = 'true' THEN 'true' END WHEN json_type(payload, '$."stage"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."stage"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."stage"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."stage"') WHEN CAST(json_extract(payload, '$."stage"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."stage"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."stage"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."stage"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."stage"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."stage"') END AS "stage",
       CASE WHEN json_type(payload, '$."Open_Closed"') IS NULL OR json_type(payload, '$."Open_Closed"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Open_Closed"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Open_Closed"'), '') WHEN json_type(payload, '$."Open_Closed"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Open_Closed"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Open_Closed"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Open_Closed"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Open_Closed"') WHEN CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Open_Closed"') END AS "Open_Closed",
       CASE WHEN json_type(payload, '$."currentStatus"') IS NULL OR json_type(payload, '$."currentStatus"') = 'NULL' THEN NULL WHEN json_type(payload, '$."currentStatus"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."currentStatus"'), '') WHEN json_type(payload, '$."currentStatus"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."currentStatus"') = 'true' THEN 'true' END WHEN json_type(payload, '$."currentStatus"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."currentStatus"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."currentStatus"') WHEN CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."currentStatus"') END AS "currentStatus",
       CASE WHEN json_type(payload, '$."lastCallStatus"') IS NULL OR json_type(payload, '$."lastCallStatus"') = 'NULL' THEN NULL WHEN json_type(payload, '$."lastCallStatus"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."lastCallStatus"'), '') WHEN json_type(payload, '$."lastCallStatus"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."lastCallStatus"') = 'true' THEN 'true' END WHEN json_type(payload, '$."lastCallStatus"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."lastCallStatus"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."lastCallStatus"') WHEN CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."lastCallStatus"') END AS "lastCallStatus",
       CASE WHEN json_type(payload, '$."Sale_Number"') IS NULL OR json_type(payload, '$."Sale_Number"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Sale_Number"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Sale_Number"'), '') WHEN json_type(payload, '$."Sale_Number"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Sale_Number"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Sale_Number"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Sale_Number"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Sale_Number"') WHEN CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Sale_Number"') END AS "Sale_Number",
       CASE WHEN json_type(payload, '$."Sale_Amount"') IS NULL OR json_type(payload, '$."Sale_Amount"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Sale_Amount"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Sale_Amount"'), '') WHEN json_type(payload, '$."Sale_Amount"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Sale_Amount"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Sale_Amount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Sale_Amount"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Sale_Amount"') WHEN CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Sale_Amount"') END AS "Sale_Amount",
       CASE WHEN json_type(payload, '$."lead_Mobile"') IS NULL OR json_type(payload, '$."lead_Mobile"') = 'NULL' THEN NULL WHEN json_type(payload, '$."lead_Mobile"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."lead_Mobile"'), '') WHEN json_type(payload, '$."lead_Mobile"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."lead_Mobile"') = 'true' THEN 'true' END WHEN json_type(payload, '$."lead_Mobile"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."lead_Mobile"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."lead_Mobile"') WHEN CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."lead_Mobile"') END AS "lead_Mobile",
       CASE WHEN json_type(payload, '$."lead_email"') IS NULL OR json_type(payload, '$."lead_email"') = 'NULL' THEN NULL WHEN json_type(payload, '$."lead_email"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."lead_email"'), '') WHEN json_type(payload, '$."lead_email"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."lead_email"') = 'true' THEN 'true' END WHEN json_type(payload, '$."lead_email"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."lead_email"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."lead_email"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."lead_email"') WHEN CAST(json_extract(payload, '$."lead_email"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."lead_email"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."lead_email"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."lead_email"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."lead_email"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."lead_email"') END AS "lead_email",
       CASE WHEN json_type(payload, '$."lead_name"') IS NULL OR json_type(payload, '$."lead_name"') = 'NULL' THEN NULL WHEN json_type(payload, '$."lead_name"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."lead_name"'), '') WHEN json_type(payload, '$."lead_name"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."lead_name"') = 'true' THEN 'true' END WHEN json_type(payload, '$."lead_name"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."lead_name"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."lead_name"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."lead_name"') WHEN CAST(json_extract(payload, '$."lead_name"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."lead_name"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."lead_name"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."lead_name"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."lead_name"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."lead_name"') END AS "lead_name",
       CASE WHEN json_type(payload, '$."State"') IS NULL OR json_type(payload, '$."State"') = 'NULL' THEN NULL WHEN json_type(payload, '$."State"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."State"'), '') WHEN json_type(payload, '$."State"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."State"') = 'true' THEN 'true' END WHEN json_type(payload, '$."State"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."State"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."State"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."State"') WHEN CAST(json_extract(payload, '$."State"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."State"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."State"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."State"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."State"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."State"') END AS "State",
       CASE WHEN json_type(payload, '$."Lead_Category"') IS NULL OR json_type(payload, '$."Lead_Category"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Lead_Category"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Lead_Category"'), '') WHEN json_type(payload, '$."Lead_Category"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Lead_Category"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Lead_Category"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Lead_Category"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Lead_Category"') WHEN CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Lead_Category"') END AS "Lead_Category",
       CASE WHEN json_type(payload, '$."Assign_Date"') IS NULL OR json_type(payload, '$."Assign_Date"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Assign_Date"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Assign_Date"'), '') WHEN json_type(payload, '$."Assign_Date"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Assign_Date"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Assign_Date"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Assign_Date"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Assign_Date"') WHEN CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Assign_Date"') END AS "Assign_Date",
       CASE WHEN json_type(payload, '$."assignOn"') IS NULL OR json_type(payload, '$."assignOn"') = 'NULL' THEN NULL WHEN json_type(payload, '$."assignOn"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."assignOn"'), '') WHEN json_type(payload, '$."assignOn"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."assignOn"') = 'true' THEN 'true' END WHEN json_type(payload, '$."assignOn"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."assignOn"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."assignOn"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."assignOn"') WHEN CAST(json_extract(payload, '$."assignOn"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."assignOn"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."assignOn"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."assignOn"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."assignOn"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."assignOn"') END AS "assignOn",
       CASE WHEN json_type(payload, '$."assign_expOn"') IS NULL OR json_type(payload, '$."assign_expOn"') = 'NULL' THEN NULL WHEN json_type(payload, '$."assign_expOn"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."assign_expOn"'), '') WHEN json_type(payload, '$."assign_expOn"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."assign_expOn"') = 'true' THEN 'true' END WHEN json_type(payload, '$."assign_expOn"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."assign_expOn"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."assign_expOn"') WHEN CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."assign_expOn"') END AS "assign_expOn",
       CASE WHEN json_type(payload, '$."calls"') IS NULL OR json_type(payload, '$."calls"') = 'NULL' THEN NULL WHEN json_type(payload, '$."calls"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."calls"'), '') WHEN json_type(payload, '$."calls"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."calls"') = 'true' THEN 'true' END WHEN json_type(payload, '$."calls"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."calls"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."calls"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."calls"') WHEN CAST(json_extract(payload, '$."calls"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."calls"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."calls"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."calls"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."calls"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."calls"') END AS "calls",
       CASE WHEN json_type(payload, '$."Chase"') IS NULL OR json_type(payload, '$."Chase"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Chase"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Chase"'), '') WHEN json_type(payload, '$."Chase"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Chase"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Chase"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Chase"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Chase"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Chase"') WHEN CAST(json_extract(payload, '$."Chase"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Chase"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Chase"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Chase"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Chase"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Chase"') END AS "Chase",
       CASE WHEN json_type(payload, '$."callDurationAmeyo"') IS NULL OR json_type(payload, '$."callDurationAmeyo"') = 'NULL' THEN NULL WHEN json_type(payload, '$."callDurationAmeyo"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."callDurationAmeyo"'), '') WHEN json_type(payload, '$."callDurationAmeyo"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."callDurationAmeyo"') = 'true' THEN 'true' END WHEN json_type(payload, '$."callDurationAmeyo"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."callDurationAmeyo"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."callDurationAmeyo"') WHEN CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."callDurationAmeyo"') END AS "callDurationAmeyo",
       CASE WHEN json_type(payload, '$."Duration"') IS NULL OR json_type(payload, '$."Duration"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Duration"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Duration"'), '') WHEN json_type(payload, '$."Duration"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Duration"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Duration"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Duration"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Duration"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Duration"') WHEN CAST(json_extract(payload, '$."Duration"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Duration"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Duration"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Duration"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Duration"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Duration"') END AS "Duration",
       CASE WHEN json_type(payload, '$."CallDuration"') IS NULL OR json_type(payload, '$."CallDuration"') = 'NULL' THEN NULL WHEN json_type(payload, '$."CallDuration"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."CallDuration"'), '') WHEN json_type(payload, '$."CallDuration"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."CallDuration"') = 'true' THEN 'true' END WHEN json_type(payload, '$."CallDuration"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."CallDuration"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."CallDuration"') WHEN CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."CallDuration"') END AS "CallDuration"
FROM ok),
k AS (SELECT *, 'lead_' || trim(Lead_id) AS lid,
  CASE WHEN coalesce(Emp_id, assign_BD) IS NOT NULL THEN 'bd_' || trim(coalesce(Emp_id, assign_BD)) END AS bid
  FROM r WHERE Lead_id IS NOT NULL AND (CASE WHEN Assign_Date IS NOT NULL THEN TRY_CAST(regexp_replace(trim(Assign_Date), 'Z$', '') AS TIMESTAMP) IS NOT NULL WHEN assignOn IS NOT NULL THEN TRY_CAST(regexp_replace(trim(assignOn), 'Z$', '') AS TIMESTAMP) IS NOT NULL ELSE true END) AND (CASE WHEN assignOn IS NOT NULL THEN TRY_CAST(regexp_replace(trim(assignOn), 'Z$', '') AS TIMESTAMP) IS NOT NULL ELSE true END) AND (CASE WHEN assign_expOn IS NOT NULL THEN TRY_CAST(regexp_replace(trim(assign_expOn), 'Z$', '') AS TIMESTAMP) IS NOT NULL WHEN assignOn IS NOT NULL THEN TRY_CAST(regexp_replace(trim(assignOn), 'Z$', '') AS TIMESTAMP) IS NOT NULL WHEN Assign_Date IS NOT NULL THEN TRY_CAST(regexp_replace(trim(Assign_Date), 'Z$', '') AS TIMESTAMP) IS NOT NULL ELSE true END)),
batch AS (SELECT seq, 'call_' || trim(Lead_id) || '_agg' AS call_id, lid AS lead_id, bid AS bd_id,
  CASE WHEN assignOn IS NOT NULL THEN TRY_CAST(regexp_replace(trim(assignOn), 'Z$', '') AS TIMESTAMP) WHEN Assign_Date IS NOT NULL THEN TRY_CAST(regexp_replace(trim(Assign_Date), 'Z$', '') AS TIMESTAMP) ELSE TIMESTAMP '2026-06-11 20:00:00' END AS call_timestamp,
  CAST(floor(coalesce(nullif(TRY_CAST(nullif(regexp_extract(trim(callDurationAmeyo), '^[+-]?(\d+\.?\d*|\.\d+)', 0), '') AS DOUBLE), 0), nullif(TRY_CAST(nullif(regexp_extract(trim(Duration), '^[+-]?(\d+\.?\d*|\.\d+)', 0), '') AS DOUBLE), 0), nullif(TRY_CAST(nullif(regexp_extract(trim(CallDuration), '^[+-]?(\d+\.?\d*|\.\d+)', 0), '') AS DOUBLE), 0), 0) * 3600 + 0.5) AS INTEGER) AS duration_seconds,
  left(coalesce(lastCallStatus, currentStatus, 'Unknown'), 50) AS outcome, CAST(NULL AS VARCHAR) AS recording_url,
  1 AS crm_logged, CASE WHEN assignOn IS NOT NULL THEN TRY_CAST(regexp_replace(trim(assignOn), 'Z$', '') AS TIMESTAMP) ELSE TIMESTAMP '2026-06-11 20:00:00' END AS crm_log_time
FROM k WHERE bid IS NOT NULL AND coalesce(TRY_CAST(nullif(regexp_extract(trim(calls), '^[+-]?\d+', 0), '') AS BIGINT), 0) > 0),
merged AS (SELECT call_id,
  arg_min_null(lead_id, seq) AS lead_id,
  arg_min_null(bd_id, seq) AS bd_id,
  arg_min_null(recording_url, seq) AS recording_url,
  arg_min_null(crm_logged, seq) AS crm_logged,
  arg_max_null(duration_seconds, seq) AS duration_seconds,
  arg_max_null(outcome, seq) AS outcome,
  arg_max_null(call_timestamp, seq) AS call_timestamp,
  arg_max_null(crm_log_time, seq) AS crm_log_time
  FROM batch GROUP BY call_id)
SELECT s.call_id, s.lead_id, s.bd_id, CASE WHEN k.call_id IS NOT NULL THEN k.call_timestamp ELSE s.call_timestamp END AS call_timestamp, CASE WHEN k.call_id IS NOT NULL THEN k.duration_seconds ELSE s.duration_seconds END AS duration_seconds, CASE WHEN k.call_id IS NOT NULL THEN k.outcome ELSE s.outcome END AS outcome, s.recording_url, s.crm_logged, CASE WHEN k.call_id IS NOT NULL THEN k.crm_log_time ELSE s.crm_log_time END AS crm_log_time
FROM (SELECT DISTINCT * FROM calls) s LEFT JOIN merged k ON k.call_id = s.call_id
UNION ALL
SELECT k.call_id, k.lead_id, k.bd_id, k.call_timestamp, k.duration_seconds, k.outcome, k.recording_url, k.crm_logged, k.crm_log_time
FROM merged k WHERE k.call_id NOT IN (SELECT call_id FROM calls WHERE call_id IS NOT NULL)
),
orders_m AS (
WITH ok AS (SELECT * FROM txn_feed WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
r AS (SELECT row_number() OVER (ORDER BY landed_at, file_name, pos) AS seq, file_name, pos,
       CASE WHEN json_type(payload, '$."TxnId"') IS NULL OR json_type(payload, '$."TxnId"') = 'NULL' THEN NULL WHEN json_type(payload, '$."TxnId"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."TxnId"'), '') WHEN json_type(payload, '$."TxnId"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."TxnId"') = 'true' THEN 'true' END WHEN json_type(payload, '$."TxnId"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."TxnId"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."TxnId"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."TxnId"') WHEN CAST(json_extract(payload, '$."TxnId"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."TxnId"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."TxnId"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."TxnId"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."TxnId"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."TxnId"') END AS "TxnId",
       CASE WHEN json_type(payload, '$."sid"') IS NULL OR json_type(payload, '$."sid"') = 'NULL' THEN NULL WHEN json_type(payload, '$."sid"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."sid"'), '') WHEN json_type(payload, '$."sid"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."sid"') = 'true' THEN 'true' END WHEN json_type(payload, '$."sid"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."sid"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."sid"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."sid"') WHEN CAST(json_extract(payload, '$."sid"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."sid"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."sid"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."sid"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."sid"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."sid"') END AS "sid",
       CASE WHEN json_type(payload, '$."mobile"') IS NULL OR json_type(payload, '$."mobile"') = 'NULL' THEN NULL WHEN json_type(payload, '$."mobile"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."mobile"'), '') WHEN json_type(payload, '$."mobile"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."mobile"') = 'true' THEN 'true' END WHEN json_type(payload, '$."mobile"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."mobile"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."mobile"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."mobile"') WHEN CAST(json_extract(payload, '$."mobile"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."mobile"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."mobile"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."mobile"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."mobile"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."mobile"') END AS "mobile",
       CASE WHEN json_type(payload, '$."email"') IS NULL OR json_type(payload, '$."email"') = 'NULL' THEN NULL WHEN json_type(payload, '$."email"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."email"'), '') WHEN json_type(payload, '$."email"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."email"') = 'true' THEN 'true' END WHEN json_type(payload, '$."email"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."email"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."email"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."email"') WHEN CAST(json_extract(payload, '$."email"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."email"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."email"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."email"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."email"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."email"') END AS "email",
       CASE WHEN json_type(payload, '$."Student"') IS NULL OR json_type(payload, '$."Student"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Student"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Student"'), '') WHEN json_type(payload, '$."Student"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Student"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Student"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Student"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Student"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Student"') WHEN CAST(json_extract(payload, '$."Student"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Student"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Student"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Student"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Student"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Student"') END AS "Student",
       CASE WHEN json_type(payload, '$."source"') IS NULL OR json_type(payload, '$."source"') = 'NULL' THEN NULL WHEN json_type(payload, '$."source"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."source"'), '') WHEN json_type(payload, '$."source"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."source"') = 'true' THEN 'true' END WHEN json_type(payload, '$."source"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."source"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."source"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."source"') WHEN CAST(json_extract(payload, '$."source"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."source"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."source"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."source"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."source"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."source"') END AS "source",
       CASE WHEN json_type(payload, '$."signUpDate"') IS NULL OR json_type(payload, '$."signUpDate"') = 'NULL' THEN NULL WHEN json_type(payload, '$."signUpDate"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."signUpDate"'), '') WHEN json_type(payload, '$."signUpDate"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."signUpDate"') = 'true' THEN 'true' END WHEN json_type(payload, '$."signUpDate"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."signUpDate"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."signUpDate"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."signUpDate"') WHEN CAST(json_extract(payload, '$."signUpDate"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."signUpDate"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."signUpDate"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."signUpDate"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."signUpDate"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."signUpDate"') END AS "signUpDate",
       CASE WHEN json_type(payload, '$."AgentEmpId"') IS NULL OR json_type(payload, '$."AgentEmpId"') = 'NULL' THEN NULL WHEN json_type(payload, '$."AgentEmpId"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."AgentEmpId"'), '') WHEN json_type(payload, '$."AgentEmpId"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."AgentEmpId"') = 'true' THEN 'true' END WHEN json_type(payload, '$."AgentEmpId"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."AgentEmpId"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."AgentEmpId"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."AgentEmpId"') WHEN CAST(json_extract(payload, '$."AgentEmpId"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."AgentEmpId"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."AgentEmpId"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."AgentEmpId"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."AgentEmpId"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."AgentEmpId"') END AS "AgentEmpId",
       CASE WHEN json_type(payload, '$."Agent"') IS NULL OR json_type(payload, '$."Agent"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Agent"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Agent"'), '') WHEN json_type(payload, '$."Agent"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Agent"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Agent"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Agent"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Agent"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Agent"') WHEN CAST(json_extract(payload, '$."Agent"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Agent"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Agent"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Agent"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Agent"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Agent"') END AS "Agent",
       CASE WHEN json_type(payload, '$."Team"') IS NULL OR json_type(payload, '$."Team"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Team"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Team"'), '') WHEN json_type(payload, '$."Team"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Team"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Team"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Team"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Team"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Team"') WHEN CAST(json_extract(payload, '$."Team"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Team"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Team"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Team"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Team"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Team"') END AS "Team",
       CASE WHEN json_type(payload, '$."goalId"') IS NULL OR json_type(payload, '$."goalId"') = 'NULL' THEN NULL WHEN json_type(payload, '$."goalId"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."goalId"'), '') WHEN json_type(payload, '$."goalId"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."goalId"') = 'true' THEN 'true' END WHEN json_type(payload, '$."goalId"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."goalId"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."goalId"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."goalId"') WHEN CAST(json_extract(payload, '$."goalId"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."goalId"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."goalId"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."goalId"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."goalId"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."goalId"') END AS "goalId",
       CASE WHEN json_type(payload, '$."product"') IS NULL OR json_type(payload, '$."product"') = 'NULL' THEN NULL WHEN json_type(payload, '$."product"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."product"'), '') WHEN json_type(payload, '$."product"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."product"') = 'true' THEN 'true' END WHEN json_type(payload, '$."product"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."product"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."product"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."product"') WHEN CAST(json_extract(payload, '$."product"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."product"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."product"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."product"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."product"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."product"') END AS "product",
       CASE WHEN json_type(payload, '$."Amount"') IS NULL OR json_type(payload, '$."Amount"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Amount"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Amount"'), '') WHEN json_type(payload, '$."Amount"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Amount"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Amount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Amount"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Amount"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Amount"') WHEN CAST(json_extract(payload, '$."Amount"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Amount"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Amount"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Amount"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Amount"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Amount"') END AS "Amount",
       CASE WHEN json_type(payload, '$."netAmount"') IS NULL OR json_type(payload, '$."netAmount"') = 'NULL' THEN NULL WHEN json_type(payload, '$."netAmount"') = 'VARCHAR' THEN json_extract_string(payload, '$."netAmount"') WHEN json_type(payload, '$."netAmount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN json_type(payload, '$."netAmount"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."netAmount"') WHEN CAST(json_extract(payload, '$."netAmount"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."netAmount"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."netAmount"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."netAmount"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."netAmount"') AS DOUBLE) AS VARCHAR) END ELSE json_extract_string(payload, '$."netAmount"') END AS "netAmount",
       CASE WHEN json_type(payload, '$."paidAmount"') IS NULL OR json_type(payload, '$."paidAmount"') = 'NULL' THEN NULL WHEN json_type(payload, '$."paidAmount"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."paidAmount"'), '') WHEN json_type(payload, '$."paidAmount"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."paidAmount"') = 'true' THEN 'true' END WHEN json_type(payload, '$."paidAmount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."paidAmount"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."paidAmount"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."paidAmount"') WHEN CAST(json_extract(payload, '$."paidAmount"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."paidAmount"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."paidAmount"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."paidAmount"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."paidAmount"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."paidAmount"') END AS "paidAmount",
       CASE WHEN json_type(payload, '$."refund"') IS NULL OR json_type(payload, '$."refund"') = 'NULL' THEN NULL WHEN json_type(payload, '$."refund"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."refund"'), '') WHEN json_type(payload, '$."refund"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."refund"') = 'true' THEN 'true' END WHEN json_type(payload, '$."refund"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."refund"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."refund"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."refund"') WHEN CAST(json_extract(payload, '$."refund"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."refund"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."refund"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."refund"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."refund"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."refund"') END AS "refund",
       CASE WHEN json_type(payload, '$."status"') IS NULL OR json_type(payload, '$."status"') = 'NULL' THEN NULL WHEN json_type(payload, '$."status"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."status"'), '') WHEN json_type(payload, '$."status"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."status"') = 'true' THEN 'true' END WHEN json_type(payload, '$."status"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."status"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."status"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."status"') WHEN CAST(json_extract(payload, '$."status"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."status"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."status"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."status"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."status"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."status"') END AS "status",
       CASE WHEN json_type(payload, '$."emiId"') IS NULL OR json_type(payload, '$."emiId"') = 'NULL' THEN NULL WHEN json_type(payload, '$."emiId"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."emiId"'), '') WHEN json_type(payload, '$."emiId"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."emiId"') = 'true' THEN 'true' END WHEN json_type(payload, '$."emiId"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."emiId"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."emiId"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."emiId"') WHEN CAST(json_extract(payload, '$."emiId"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."emiId"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."emiId"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."emiId"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."emiId"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."emiId"') END AS "emiId",
       CASE WHEN json_type(payload, '$."TxnOn"') IS NULL OR json_type(payload, '$."TxnOn"') = 'NULL' THEN NULL WHEN json_type(payload, '$."TxnOn"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."TxnOn"'), '') WHEN json_type(payload, '$."TxnOn"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."TxnOn"') = 'true' THEN 'true' END WHEN json_type(payload, '$."TxnOn"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."TxnOn"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."TxnOn"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."TxnOn"') WHEN CAST(json_extract(payload, '$."TxnOn"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."TxnOn"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."TxnOn"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."TxnOn"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."TxnOn"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."TxnOn"') END AS "TxnOn",
       CASE WHEN json_type(payload, '$."date"') IS NULL OR json_type(payload, '$."date"') = 'NULL' THEN NULL WHEN json_type(payload, '$."date"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."date"'), '') WHEN json_type(payload, '$."date"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."date"') = 'true' THEN 'true' END WHEN json_type(payload, '$."date"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."date"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."date"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."date"') WHEN CAST(json_extract(payload, '$."date"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."date"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."date"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."date"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."date"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."date"') END AS "date",
       CASE WHEN json_type(payload, '$."paymentMethod"') IS NULL OR json_type(payload, '$."paymentMethod"') = 'NULL' THEN NULL WHEN json_type(payload, '$."paymentMethod"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."paymentMethod"'), '') WHEN json_type(payload, '$."paymentMethod"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."paymentMethod"') = 'true' THEN 'true' END WHEN json_type(payload, '$."paymentMethod"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."paymentMethod"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."paymentMethod"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."paymentMethod"') WHEN CAST(json_extract(payload, '$."paymentMethod"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."paymentMethod"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."paymentMethod"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."paymentMethod"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."paymentMethod"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."paymentMethod"') END AS "paymentMethod",
       CASE WHEN json_type(payload, '$."paymentMode"') IS NULL OR json_type(payload, '$."paymentMode"') = 'NULL' THEN NULL WHEN json_type(payload, '$."paymentMode"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."paymentMode"'), '') WHEN json_type(payload, '$."paymentMode"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."paymentMode"') = 'true' THEN 'true' END WHEN json_type(payload, '$."paymentMode"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."paymentMode"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."paymentMode"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."paymentMode"') WHEN CAST(json_extract(payload, '$."paymentMode"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."paymentMode"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."paymentMode"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."paymentMode"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."paymentMode"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."paymentMode"') END AS "paymentMode"
FROM ok),
v AS (SELECT *, coalesce(TRY_CAST(nullif(regexp_extract(trim(Amount), '^[+-]?(\d+\.?\d*|\.\d+)', 0), '') AS DOUBLE), 0) AS g, CASE WHEN netAmount IS NOT NULL THEN TRY_CAST(nullif(regexp_extract(trim(netAmount), '^[+-]?(\d+\.?\d*|\.\d+)', 0), '') AS DOUBLE) ELSE coalesce(TRY_CAST(nullif(regexp_extract(trim(Amount), '^[+-]?(\d+\.?\d*|\.\d+)', 0), '') AS DOUBLE), 0) END AS n, coalesce(TRY_CAST(nullif(regexp_extract(trim(paidAmount), '^[+-]?(\d+\.?\d*|\.\d+)', 0), '') AS DOUBLE), 0) AS p FROM r WHERE TxnId IS NOT NULL AND (netAmount IS NULL OR TRY_CAST(nullif(regexp_extract(trim(netAmount), '^[+-]?(\d+\.?\d*|\.\d+)', 0), '') AS DOUBLE) IS NOT NULL) AND (CASE WHEN TxnOn IS NOT NULL THEN TRY_CAST(regexp_replace(trim(TxnOn), 'Z$', '') AS TIMESTAMP) IS NOT NULL WHEN date IS NOT NULL THEN TRY_CAST(regexp_replace(trim(date), 'Z$', '') AS TIMESTAMP) IS NOT NULL ELSE true END)),
batch AS (SELECT seq, 'txn_' || TxnId AS order_id,
  CASE WHEN sid IS NOT NULL THEN 'lead_' || trim(sid) WHEN mobile IS NOT NULL THEN 'lead_m' || mobile END AS lead_id,
  CASE WHEN AgentEmpId IS NOT NULL THEN 'bd_' || trim(AgentEmpId) END AS bd_id, coalesce(goalId, product) AS course_id,
  CAST(g AS DECIMAL(12,2)) AS gross_amount, CAST(greatest(0, g - n) AS DECIMAL(12,2)) AS waiver_amount,
  CAST(n AS DECIMAL(12,2)) AS net_amount,
  coalesce(CASE WHEN TxnOn IS NOT NULL THEN TRY_CAST(regexp_replace(trim(TxnOn), 'Z$', '') AS TIMESTAMP) WHEN date IS NOT NULL THEN TRY_CAST(regexp_replace(trim(date), 'Z$', '') AS TIMESTAMP) END, TIMESTAMP '2026-06-11 20:00:00') AS sale_date,
  CASE WHEN trim(coalesce(emiId, '')) <> '' THEN 'EMI' WHEN p > 0 AND p < n THEN 'Partial' ELSE 'Full' END AS payment_type,
  CASE WHEN coalesce(TRY_CAST(nullif(regexp_extract(trim(refund), '^[+-]?(\d+\.?\d*|\.\d+)', 0), '') AS DOUBLE), 0) > 0 OR regexp_matches(coalesce(status, ''), '(?i)refund') THEN 'Refunded'
       WHEN regexp_matches(coalesce(status, ''), '(?i)hold|pending') THEN 'On Hold' ELSE 'Confirmed' END AS status
FROM v),
merged AS (SELECT order_id,
  arg_min_null(lead_id, seq) AS lead_id,
  arg_min_null(bd_id, seq) AS bd_id,
  arg_min_null(course_id, seq) AS course_id,
  arg_min_null(sale_date, seq) AS sale_date,
  arg_max_null(gross_amount, seq) AS gross_amount,
  arg_max_null(waiver_amount, seq) AS waiver_amount,
  arg_max_null(net_amount, seq) AS net_amount,
  arg_max_null(status, seq) AS status,
  arg_max_null(payment_type, seq) AS payment_type
  FROM batch GROUP BY order_id)
SELECT s.order_id, s.lead_id, s.bd_id, s.course_id, CASE WHEN k.order_id IS NOT NULL THEN k.gross_amount ELSE s.gross_amount END AS gross_amount, CASE WHEN k.order_id IS NOT NULL THEN k.waiver_amount ELSE s.waiver_amount END AS waiver_amount, CASE WHEN k.order_id IS NOT NULL THEN k.net_amount ELSE s.net_amount END AS net_amount, s.sale_date, CASE WHEN k.order_id IS NOT NULL THEN k.payment_type ELSE s.payment_type END AS payment_type, CASE WHEN k.order_id IS NOT NULL THEN k.status ELSE s.status END AS status
FROM sale_orders s LEFT JOIN merged k ON k.order_id = s.order_id
UNION ALL
SELECT k.order_id, k.lead_id, k.bd_id, k.course_id, k.gross_amount, k.waiver_amount, k.net_amount, k.sale_date, k.payment_type, k.status
FROM merged k WHERE k.order_id NOT IN (SELECT order_id FROM sale_orders WHERE order_id IS NOT NULL)
),
fu_m AS (
WITH ok AS (SELECT * FROM crm_feed WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
r AS (SELECT row_number() OVER (ORDER BY landed_at, file_name, pos) AS seq, file_name, pos,
       CASE WHEN json_type(payload, '$."Lead_id"') IS NULL OR json_type(payload, '$."Lead_id"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Lead_id"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Lead_id"'), '') WHEN json_type(payload, '$."Lead_id"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Lead_id"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Lead_id"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Lead_id"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Lead_id"') WHEN CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Lead_id"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Lead_id"') END AS "Lead_id",
       CASE WHEN json_type(payload, '$."Emp_id"') IS NULL OR json_type(payload, '$."Emp_id"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Emp_id"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Emp_id"'), '') WHEN json_type(payload, '$."Emp_id"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Emp_id"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Emp_id"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Emp_id"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Emp_id"') WHEN CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Emp_id"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Emp_id"') END AS "Emp_id",
       CASE WHEN json_type(payload, '$."assign_BD"') IS NULL OR json_type(payload, '$."assign_BD"') = 'NULL' THEN NULL WHEN json_type(payload, '$."assign_BD"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."assign_BD"'), '') WHEN json_type(payload, '$."assign_BD"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."assign_BD"') = 'true' THEN 'true' END WHEN json_type(payload, '$."assign_BD"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."assign_BD"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."assign_BD"') WHEN CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."assign_BD"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."assign_BD"') END AS "assign_BD",
       CASE WHEN json_type(payload, '$."Agent"') IS NULL OR json_type(payload, '$."Agent"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Agent"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Agent"'), '') WHEN json_type(payload, '$."Agent"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Agent"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Agent"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Agent"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Agent"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Agent"') WHEN CAST(json_extract(payload, '$."Agent"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Agent"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Agent"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Agent"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Agent"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Agent"') END AS "Agent",
       CASE WHEN json_type(payload, '$."employeeEmail"') IS NULL OR json_type(payload, '$."employeeEmail"') = 'NULL' THEN NULL WHEN json_type(payload, '$."employeeEmail"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."employeeEmail"'), '') WHEN json_type(payload, '$."employeeEmail"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."employeeEmail"') = 'true' THEN 'true' END WHEN json_type(payload, '$."employeeEmail"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."employeeEmail"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."employeeEmail"') WHEN CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."employeeEmail"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."employeeEmail"') END AS "employeeEmail",
       CASE WHEN json_type(payload, '$."team_name"') IS NULL OR json_type(payload, '$."team_name"') = 'NULL' THEN NULL WHEN json_type(payload, '$."team_name"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."team_name"'), '') WHEN json_type(payload, '$."team_name"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."team_name"') = 'true' THEN 'true' END WHEN json_type(payload, '$."team_name"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."team_name"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."team_name"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."team_name"') WHEN CAST(json_extract(payload, '$."team_name"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."team_name"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."team_name"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."team_name"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."team_name"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."team_name"') END AS "team_name",
       CASE WHEN json_type(payload, '$."sources"') IS NULL OR json_type(payload, '$."sources"') = 'NULL' THEN NULL WHEN json_type(payload, '$."sources"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."sources"'), '') WHEN json_type(payload, '$."sources"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."sources"') = 'true' THEN 'true' END WHEN json_type(payload, '$."sources"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."sources"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."sources"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."sources"') WHEN CAST(json_extract(payload, '$."sources"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."sources"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."sources"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."sources"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."sources"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."sources"') END AS "sources",
       CASE WHEN json_type(payload, '$."source_tag"') IS NULL OR json_type(payload, '$."source_tag"') = 'NULL' THEN NULL WHEN json_type(payload, '$."source_tag"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."source_tag"'), '') WHEN json_type(payload, '$."source_tag"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."source_tag"') = 'true' THEN 'true' END WHEN json_type(payload, '$."source_tag"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."source_tag"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."source_tag"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."source_tag"') WHEN CAST(json_extract(payload, '$."source_tag"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."source_tag"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."source_tag"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."source_tag"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."source_tag"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."source_tag"') END AS "source_tag",
       CASE WHEN json_type(payload, '$."stage"') IS NULL OR json_type(payload, '$."stage"') = 'NULL' THEN NULL WHEN json_type(payload, '$."stage"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."stage"'), '') WHEN json_type(payload, '$."stage"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."stage"') = 'true' THEN 'true' END WHEN json_type(payload, '$."stage"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."stage"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."stage"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."stage"') WHEN CAST(json_extract(payload, '$."stage"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."stage"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."stage"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."stage"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."stage"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."stage"') END AS "stage",
       CASE WHEN json_type(payload, '$."Open_Closed"') IS NULL OR json_type(payload, '$."Open_Closed"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Open_Closed"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Open_Closed"'), '') WHEN json_type(payload, '$."Open_Closed"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Open_Closed"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Open_Closed"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Open_Closed"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Open_Closed"') WHEN CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Open_Closed"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Open_Closed"') END AS "Open_Closed",
       CASE WHEN json_type(payload, '$."currentStatus"') IS NULL OR json_type(payload, '$."currentStatus"') = 'NULL' THEN NULL WHEN json_type(payload, '$."currentStatus"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."currentStatus"'), '') WHEN json_type(payload, '$."currentStatus"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."currentStatus"') = 'true' THEN 'true' END WHEN json_type(payload, '$."currentStatus"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."currentStatus"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."currentStatus"') WHEN CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."currentStatus"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."currentStatus"') END AS "currentStatus",
       CASE WHEN json_type(payload, '$."lastCallStatus"') IS NULL OR json_type(payload, '$."lastCallStatus"') = 'NULL' THEN NULL WHEN json_type(payload, '$."lastCallStatus"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."lastCallStatus"'), '') WHEN json_type(payload, '$."lastCallStatus"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."lastCallStatus"') = 'true' THEN 'true' END WHEN json_type(payload, '$."lastCallStatus"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."lastCallStatus"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."lastCallStatus"') WHEN CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."lastCallStatus"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."lastCallStatus"') END AS "lastCallStatus",
       CASE WHEN json_type(payload, '$."Sale_Number"') IS NULL OR json_type(payload, '$."Sale_Number"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Sale_Number"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Sale_Number"'), '') WHEN json_type(payload, '$."Sale_Number"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Sale_Number"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Sale_Number"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Sale_Number"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Sale_Number"') WHEN CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Sale_Number"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Sale_Number"') END AS "Sale_Number",
       CASE WHEN json_type(payload, '$."Sale_Amount"') IS NULL OR json_type(payload, '$."Sale_Amount"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Sale_Amount"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Sale_Amount"'), '') WHEN json_type(payload, '$."Sale_Amount"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Sale_Amount"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Sale_Amount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Sale_Amount"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Sale_Amount"') WHEN CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Sale_Amount"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Sale_Amount"') END AS "Sale_Amount",
       CASE WHEN json_type(payload, '$."lead_Mobile"') IS NULL OR json_type(payload, '$."lead_Mobile"') = 'NULL' THEN NULL WHEN json_type(payload, '$."lead_Mobile"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."lead_Mobile"'), '') WHEN json_type(payload, '$."lead_Mobile"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."lead_Mobile"') = 'true' THEN 'true' END WHEN json_type(payload, '$."lead_Mobile"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."lead_Mobile"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."lead_Mobile"') WHEN CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."lead_Mobile"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."lead_Mobile"') END AS "lead_Mobile",
       CASE WHEN json_type(payload, '$."lead_email"') IS NULL OR json_type(payload, '$."lead_email"') = 'NULL' THEN NULL WHEN json_type(payload, '$."lead_email"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."lead_email"'), '') WHEN json_type(payload, '$."lead_email"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."lead_email"') = 'true' THEN 'true' END WHEN json_type(payload, '$."lead_email"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."lead_email"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."lead_email"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."lead_email"') WHEN CAST(json_extract(payload, '$."lead_email"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."lead_email"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."lead_email"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."lead_email"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."lead_email"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."lead_email"') END AS "lead_email",
       CASE WHEN json_type(payload, '$."lead_name"') IS NULL OR json_type(payload, '$."lead_name"') = 'NULL' THEN NULL WHEN json_type(payload, '$."lead_name"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."lead_name"'), '') WHEN json_type(payload, '$."lead_name"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."lead_name"') = 'true' THEN 'true' END WHEN json_type(payload, '$."lead_name"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."lead_name"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."lead_name"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."lead_name"') WHEN CAST(json_extract(payload, '$."lead_name"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."lead_name"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."lead_name"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."lead_name"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."lead_name"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."lead_name"') END AS "lead_name",
       CASE WHEN json_type(payload, '$."State"') IS NULL OR json_type(payload, '$."State"') = 'NULL' THEN NULL WHEN json_type(payload, '$."State"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."State"'), '') WHEN json_type(payload, '$."State"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."State"') = 'true' THEN 'true' END WHEN json_type(payload, '$."State"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."State"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."State"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."State"') WHEN CAST(json_extract(payload, '$."State"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."State"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."State"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."State"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."State"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."State"') END AS "State",
       CASE WHEN json_type(payload, '$."Lead_Category"') IS NULL OR json_type(payload, '$."Lead_Category"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Lead_Category"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Lead_Category"'), '') WHEN json_type(payload, '$."Lead_Category"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Lead_Category"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Lead_Category"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Lead_Category"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Lead_Category"') WHEN CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Lead_Category"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Lead_Category"') END AS "Lead_Category",
       CASE WHEN json_type(payload, '$."Assign_Date"') IS NULL OR json_type(payload, '$."Assign_Date"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Assign_Date"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Assign_Date"'), '') WHEN json_type(payload, '$."Assign_Date"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Assign_Date"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Assign_Date"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Assign_Date"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Assign_Date"') WHEN CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Assign_Date"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Assign_Date"') END AS "Assign_Date",
       CASE WHEN json_type(payload, '$."assignOn"') IS NULL OR json_type(payload, '$."assignOn"') = 'NULL' THEN NULL WHEN json_type(payload, '$."assignOn"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."assignOn"'), '') WHEN json_type(payload, '$."assignOn"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."assignOn"') = 'true' THEN 'true' END WHEN json_type(payload, '$."assignOn"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."assignOn"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."assignOn"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."assignOn"') WHEN CAST(json_extract(payload, '$."assignOn"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."assignOn"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."assignOn"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."assignOn"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."assignOn"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."assignOn"') END AS "assignOn",
       CASE WHEN json_type(payload, '$."assign_expOn"') IS NULL OR json_type(payload, '$."assign_expOn"') = 'NULL' THEN NULL WHEN json_type(payload, '$."assign_expOn"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."assign_expOn"'), '') WHEN json_type(payload, '$."assign_expOn"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."assign_expOn"') = 'true' THEN 'true' END WHEN json_type(payload, '$."assign_expOn"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."assign_expOn"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."assign_expOn"') WHEN CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."assign_expOn"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."assign_expOn"') END AS "assign_expOn",
       CASE WHEN json_type(payload, '$."calls"') IS NULL OR json_type(payload, '$."calls"') = 'NULL' THEN NULL WHEN json_type(payload, '$."calls"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."calls"'), '') WHEN json_type(payload, '$."calls"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."calls"') = 'true' THEN 'true' END WHEN json_type(payload, '$."calls"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."calls"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."calls"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."calls"') WHEN CAST(json_extract(payload, '$."calls"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."calls"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."calls"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."calls"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."calls"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."calls"') END AS "calls",
       CASE WHEN json_type(payload, '$."Chase"') IS NULL OR json_type(payload, '$."Chase"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Chase"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Chase"'), '') WHEN json_type(payload, '$."Chase"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Chase"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Chase"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Chase"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Chase"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Chase"') WHEN CAST(json_extract(payload, '$."Chase"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Chase"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Chase"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Chase"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Chase"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Chase"') END AS "Chase",
       CASE WHEN json_type(payload, '$."callDurationAmeyo"') IS NULL OR json_type(payload, '$."callDurationAmeyo"') = 'NULL' THEN NULL WHEN json_type(payload, '$."callDurationAmeyo"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."callDurationAmeyo"'), '') WHEN json_type(payload, '$."callDurationAmeyo"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."callDurationAmeyo"') = 'true' THEN 'true' END WHEN json_type(payload, '$."callDurationAmeyo"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."callDurationAmeyo"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."callDurationAmeyo"') WHEN CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."callDurationAmeyo"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."callDurationAmeyo"') END AS "callDurationAmeyo",
       CASE WHEN json_type(payload, '$."Duration"') IS NULL OR json_type(payload, '$."Duration"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Duration"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Duration"'), '') WHEN json_type(payload, '$."Duration"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Duration"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Duration"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Duration"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Duration"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Duration"') WHEN CAST(json_extract(payload, '$."Duration"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Duration"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Duration"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Duration"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Duration"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Duration"') END AS "Duration",
       CASE WHEN json_type(payload, '$."CallDuration"') IS NULL OR json_type(payload, '$."CallDuration"') = 'NULL' THEN NULL WHEN json_type(payload, '$."CallDuration"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."CallDuration"'), '') WHEN json_type(payload, '$."CallDuration"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."CallDuration"') = 'true' THEN 'true' END WHEN json_type(payload, '$."CallDuration"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."CallDuration"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."CallDuration"') WHEN CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."CallDuration"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."CallDuration"') END AS "CallDuration"
FROM ok),
k AS (SELECT *, 'lead_' || trim(Lead_id) AS lid,
  CASE WHEN coalesce(Emp_id, assign_BD) IS NOT NULL THEN 'bd_' || trim(coalesce(Emp_id, assign_BD)) END AS bid
  FROM r WHERE Lead_id IS NOT NULL AND (CASE WHEN Assign_Date IS NOT NULL THEN TRY_CAST(regexp_replace(trim(Assign_Date), 'Z$', '') AS TIMESTAMP) IS NOT NULL WHEN assignOn IS NOT NULL THEN TRY_CAST(regexp_replace(trim(assignOn), 'Z$', '') AS TIMESTAMP) IS NOT NULL ELSE true END) AND (CASE WHEN assignOn IS NOT NULL THEN TRY_CAST(regexp_replace(trim(assignOn), 'Z$', '') AS TIMESTAMP) IS NOT NULL ELSE true END) AND (CASE WHEN assign_expOn IS NOT NULL THEN TRY_CAST(regexp_replace(trim(assign_expOn), 'Z$', '') AS TIMESTAMP) IS NOT NULL WHEN assignOn IS NOT NULL THEN TRY_CAST(regexp_replace(trim(assignOn), 'Z$', '') AS TIMESTAMP) IS NOT NULL WHEN Assign_Date IS NOT NULL THEN TRY_CAST(regexp_replace(trim(Assign_Date), 'Z$', '') AS TIMESTAMP) IS NOT NULL ELSE true END)),
s AS (SELECT *, CASE WHEN (CASE WHEN Sale_Number IS NOT NULL THEN 'Converted' WHEN trim(coalesce(Open_Closed, '')) = 'Closed' THEN 'Lost' WHEN regexp_matches(coalesce(stage, ''), '(?i)follow.?up required|interested|promise.?to.?pay|high intent|sales.?done') OR lower(coalesce(currentStatus, '')) = 'interested' THEN 'Interested' WHEN Sale_Amount IS NOT NULL THEN 'Proposal' ELSE 'Open' END) NOT IN ('Converted', 'Lost') AND coalesce(TRY_CAST(nullif(regexp_extract(trim(Chase), '^[+-]?\d+', 0), '') AS BIGINT), 0) > 0 THEN 'Pending' ELSE 'Done' END AS st FROM k WHERE bid IS NOT NULL),
batch AS (SELECT seq, 'fu_' || trim(Lead_id) AS followup_id, lid AS lead_id, bid AS bd_id,
  CASE WHEN assign_expOn IS NOT NULL THEN TRY_CAST(regexp_replace(trim(assign_expOn), 'Z$', '') AS TIMESTAMP) WHEN assignOn IS NOT NULL THEN TRY_CAST(regexp_replace(trim(assignOn), 'Z$', '') AS TIMESTAMP) WHEN Assign_Date IS NOT NULL THEN TRY_CAST(regexp_replace(trim(Assign_Date), 'Z$', '') AS TIMESTAMP) ELSE TIMESTAMP '2026-06-11 20:00:00' END AS scheduled_date,
  CASE WHEN st = 'Done' THEN TRY_CAST(regexp_replace(trim(assignOn), 'Z$', '') AS TIMESTAMP) END AS actual_followup_date, CAST(NULL AS DECIMAL(6,1)) AS gap_hours, st AS status
FROM s),
merged AS (SELECT followup_id,
  arg_min_null(lead_id, seq) AS lead_id,
  arg_min_null(bd_id, seq) AS bd_id,
  arg_max_null(scheduled_date, seq) AS scheduled_date,
  arg_max_null(status, seq) AS status,
  arg_max_null(actual_followup_date, seq) AS actual_followup_date,
  arg_max_null(gap_hours, seq) AS gap_hours
  FROM batch GROUP BY followup_id)
SELECT s.followup_id, s.lead_id, s.bd_id, CASE WHEN k.followup_id IS NOT NULL THEN k.scheduled_date ELSE s.scheduled_date END AS scheduled_date, CASE WHEN k.followup_id IS NOT NULL THEN k.actual_followup_date ELSE s.actual_followup_date END AS actual_followup_date, CASE WHEN k.followup_id IS NOT NULL THEN k.gap_hours ELSE s.gap_hours END AS gap_hours, CASE WHEN k.followup_id IS NOT NULL THEN k.status ELSE s.status END AS status
FROM followups s LEFT JOIN merged k ON k.followup_id = s.followup_id
UNION ALL
SELECT k.followup_id, k.lead_id, k.bd_id, k.scheduled_date, k.actual_followup_date, k.gap_hours, k.status
FROM merged k WHERE k.followup_id NOT IN (SELECT followup_id FROM followups WHERE followup_id IS NOT NULL)
),
coll_m AS (
WITH ok AS (SELECT * FROM txn_feed WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
r AS (SELECT row_number() OVER (ORDER BY landed_at, file_name, pos) AS seq, file_name, pos,
       CASE WHEN json_type(payload, '$."TxnId"') IS NULL OR json_type(payload, '$."TxnId"') = 'NULL' THEN NULL WHEN json_type(payload, '$."TxnId"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."TxnId"'), '') WHEN json_type(payload, '$."TxnId"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."TxnId"') = 'true' THEN 'true' END WHEN json_type(payload, '$."TxnId"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."TxnId"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."TxnId"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."TxnId"') WHEN CAST(json_extract(payload, '$."TxnId"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."TxnId"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."TxnId"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."TxnId"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."TxnId"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."TxnId"') END AS "TxnId",
       CASE WHEN json_type(payload, '$."sid"') IS NULL OR json_type(payload, '$."sid"') = 'NULL' THEN NULL WHEN json_type(payload, '$."sid"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."sid"'), '') WHEN json_type(payload, '$."sid"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."sid"') = 'true' THEN 'true' END WHEN json_type(payload, '$."sid"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."sid"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."sid"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."sid"') WHEN CAST(json_extract(payload, '$."sid"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."sid"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."sid"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."sid"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."sid"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."sid"') END AS "sid",
       CASE WHEN json_type(payload, '$."mobile"') IS NULL OR json_type(payload, '$."mobile"') = 'NULL' THEN NULL WHEN json_type(payload, '$."mobile"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."mobile"'), '') WHEN json_type(payload, '$."mobile"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."mobile"') = 'true' THEN 'true' END WHEN json_type(payload, '$."mobile"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."mobile"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."mobile"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."mobile"') WHEN CAST(json_extract(payload, '$."mobile"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."mobile"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."mobile"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."mobile"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."mobile"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."mobile"') END AS "mobile",
       CASE WHEN json_type(payload, '$."email"') IS NULL OR json_type(payload, '$."email"') = 'NULL' THEN NULL WHEN json_type(payload, '$."email"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."email"'), '') WHEN json_type(payload, '$."email"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."email"') = 'true' THEN 'true' END WHEN json_type(payload, '$."email"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."email"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."email"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."email"') WHEN CAST(json_extract(payload, '$."email"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."email"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."email"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."email"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."email"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."email"') END AS "email",
       CASE WHEN json_type(payload, '$."Student"') IS NULL OR json_type(payload, '$."Student"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Student"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Student"'), '') WHEN json_type(payload, '$."Student"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Student"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Student"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Student"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Student"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Student"') WHEN CAST(json_extract(payload, '$."Student"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Student"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Student"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Student"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Student"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Student"') END AS "Student",
       CASE WHEN json_type(payload, '$."source"') IS NULL OR json_type(payload, '$."source"') = 'NULL' THEN NULL WHEN json_type(payload, '$."source"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."source"'), '') WHEN json_type(payload, '$."source"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."source"') = 'true' THEN 'true' END WHEN json_type(payload, '$."source"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."source"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."source"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."source"') WHEN CAST(json_extract(payload, '$."source"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."source"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."source"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."source"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."source"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."source"') END AS "source",
       CASE WHEN json_type(payload, '$."signUpDate"') IS NULL OR json_type(payload, '$."signUpDate"') = 'NULL' THEN NULL WHEN json_type(payload, '$."signUpDate"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."signUpDate"'), '') WHEN json_type(payload, '$."signUpDate"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."signUpDate"') = 'true' THEN 'true' END WHEN json_type(payload, '$."signUpDate"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."signUpDate"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."signUpDate"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."signUpDate"') WHEN CAST(json_extract(payload, '$."signUpDate"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."signUpDate"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."signUpDate"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."signUpDate"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."signUpDate"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."signUpDate"') END AS "signUpDate",
       CASE WHEN json_type(payload, '$."AgentEmpId"') IS NULL OR json_type(payload, '$."AgentEmpId"') = 'NULL' THEN NULL WHEN json_type(payload, '$."AgentEmpId"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."AgentEmpId"'), '') WHEN json_type(payload, '$."AgentEmpId"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."AgentEmpId"') = 'true' THEN 'true' END WHEN json_type(payload, '$."AgentEmpId"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."AgentEmpId"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."AgentEmpId"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."AgentEmpId"') WHEN CAST(json_extract(payload, '$."AgentEmpId"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."AgentEmpId"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."AgentEmpId"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."AgentEmpId"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."AgentEmpId"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."AgentEmpId"') END AS "AgentEmpId",
       CASE WHEN json_type(payload, '$."Agent"') IS NULL OR json_type(payload, '$."Agent"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Agent"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Agent"'), '') WHEN json_type(payload, '$."Agent"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Agent"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Agent"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Agent"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Agent"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Agent"') WHEN CAST(json_extract(payload, '$."Agent"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Agent"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Agent"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Agent"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Agent"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Agent"') END AS "Agent",
       CASE WHEN json_type(payload, '$."Team"') IS NULL OR json_type(payload, '$."Team"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Team"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Team"'), '') WHEN json_type(payload, '$."Team"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Team"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Team"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Team"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Team"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Team"') WHEN CAST(json_extract(payload, '$."Team"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Team"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Team"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Team"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Team"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Team"') END AS "Team",
       CASE WHEN json_type(payload, '$."goalId"') IS NULL OR json_type(payload, '$."goalId"') = 'NULL' THEN NULL WHEN json_type(payload, '$."goalId"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."goalId"'), '') WHEN json_type(payload, '$."goalId"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."goalId"') = 'true' THEN 'true' END WHEN json_type(payload, '$."goalId"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."goalId"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."goalId"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."goalId"') WHEN CAST(json_extract(payload, '$."goalId"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."goalId"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."goalId"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."goalId"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."goalId"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."goalId"') END AS "goalId",
       CASE WHEN json_type(payload, '$."product"') IS NULL OR json_type(payload, '$."product"') = 'NULL' THEN NULL WHEN json_type(payload, '$."product"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."product"'), '') WHEN json_type(payload, '$."product"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."product"') = 'true' THEN 'true' END WHEN json_type(payload, '$."product"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."product"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."product"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."product"') WHEN CAST(json_extract(payload, '$."product"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."product"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."product"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."product"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."product"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."product"') END AS "product",
       CASE WHEN json_type(payload, '$."Amount"') IS NULL OR json_type(payload, '$."Amount"') = 'NULL' THEN NULL WHEN json_type(payload, '$."Amount"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."Amount"'), '') WHEN json_type(payload, '$."Amount"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."Amount"') = 'true' THEN 'true' END WHEN json_type(payload, '$."Amount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."Amount"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."Amount"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."Amount"') WHEN CAST(json_extract(payload, '$."Amount"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."Amount"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."Amount"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."Amount"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."Amount"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."Amount"') END AS "Amount",
       CASE WHEN json_type(payload, '$."netAmount"') IS NULL OR json_type(payload, '$."netAmount"') = 'NULL' THEN NULL WHEN json_type(payload, '$."netAmount"') = 'VARCHAR' THEN json_extract_string(payload, '$."netAmount"') WHEN json_type(payload, '$."netAmount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN json_type(payload, '$."netAmount"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."netAmount"') WHEN CAST(json_extract(payload, '$."netAmount"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."netAmount"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."netAmount"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."netAmount"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."netAmount"') AS DOUBLE) AS VARCHAR) END ELSE json_extract_string(payload, '$."netAmount"') END AS "netAmount",
       CASE WHEN json_type(payload, '$."paidAmount"') IS NULL OR json_type(payload, '$."paidAmount"') = 'NULL' THEN NULL WHEN json_type(payload, '$."paidAmount"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."paidAmount"'), '') WHEN json_type(payload, '$."paidAmount"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."paidAmount"') = 'true' THEN 'true' END WHEN json_type(payload, '$."paidAmount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."paidAmount"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."paidAmount"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."paidAmount"') WHEN CAST(json_extract(payload, '$."paidAmount"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."paidAmount"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."paidAmount"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."paidAmount"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."paidAmount"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."paidAmount"') END AS "paidAmount",
       CASE WHEN json_type(payload, '$."refund"') IS NULL OR json_type(payload, '$."refund"') = 'NULL' THEN NULL WHEN json_type(payload, '$."refund"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."refund"'), '') WHEN json_type(payload, '$."refund"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."refund"') = 'true' THEN 'true' END WHEN json_type(payload, '$."refund"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."refund"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."refund"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."refund"') WHEN CAST(json_extract(payload, '$."refund"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."refund"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."refund"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."refund"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."refund"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."refund"') END AS "refund",
       CASE WHEN json_type(payload, '$."status"') IS NULL OR json_type(payload, '$."status"') = 'NULL' THEN NULL WHEN json_type(payload, '$."status"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."status"'), '') WHEN json_type(payload, '$."status"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."status"') = 'true' THEN 'true' END WHEN json_type(payload, '$."status"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."status"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."status"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."status"') WHEN CAST(json_extract(payload, '$."status"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."status"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."status"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."status"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."status"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."status"') END AS "status",
       CASE WHEN json_type(payload, '$."emiId"') IS NULL OR json_type(payload, '$."emiId"') = 'NULL' THEN NULL WHEN json_type(payload, '$."emiId"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."emiId"'), '') WHEN json_type(payload, '$."emiId"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."emiId"') = 'true' THEN 'true' END WHEN json_type(payload, '$."emiId"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."emiId"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."emiId"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."emiId"') WHEN CAST(json_extract(payload, '$."emiId"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."emiId"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."emiId"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."emiId"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."emiId"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."emiId"') END AS "emiId",
       CASE WHEN json_type(payload, '$."TxnOn"') IS NULL OR json_type(payload, '$."TxnOn"') = 'NULL' THEN NULL WHEN json_type(payload, '$."TxnOn"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."TxnOn"'), '') WHEN json_type(payload, '$."TxnOn"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."TxnOn"') = 'true' THEN 'true' END WHEN json_type(payload, '$."TxnOn"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."TxnOn"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."TxnOn"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."TxnOn"') WHEN CAST(json_extract(payload, '$."TxnOn"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."TxnOn"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."TxnOn"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."TxnOn"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."TxnOn"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."TxnOn"') END AS "TxnOn",
       CASE WHEN json_type(payload, '$."date"') IS NULL OR json_type(payload, '$."date"') = 'NULL' THEN NULL WHEN json_type(payload, '$."date"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."date"'), '') WHEN json_type(payload, '$."date"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."date"') = 'true' THEN 'true' END WHEN json_type(payload, '$."date"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."date"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."date"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."date"') WHEN CAST(json_extract(payload, '$."date"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."date"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."date"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."date"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."date"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."date"') END AS "date",
       CASE WHEN json_type(payload, '$."paymentMethod"') IS NULL OR json_type(payload, '$."paymentMethod"') = 'NULL' THEN NULL WHEN json_type(payload, '$."paymentMethod"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."paymentMethod"'), '') WHEN json_type(payload, '$."paymentMethod"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."paymentMethod"') = 'true' THEN 'true' END WHEN json_type(payload, '$."paymentMethod"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."paymentMethod"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."paymentMethod"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."paymentMethod"') WHEN CAST(json_extract(payload, '$."paymentMethod"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."paymentMethod"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."paymentMethod"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."paymentMethod"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."paymentMethod"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."paymentMethod"') END AS "paymentMethod",
       CASE WHEN json_type(payload, '$."paymentMode"') IS NULL OR json_type(payload, '$."paymentMode"') = 'NULL' THEN NULL WHEN json_type(payload, '$."paymentMode"') = 'VARCHAR' THEN nullif(json_extract_string(payload, '$."paymentMode"'), '') WHEN json_type(payload, '$."paymentMode"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, '$."paymentMode"') = 'true' THEN 'true' END WHEN json_type(payload, '$."paymentMode"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract(payload, '$."paymentMode"') AS DOUBLE) = 0 THEN NULL ELSE CASE WHEN json_type(payload, '$."paymentMode"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(payload, '$."paymentMode"') WHEN CAST(json_extract(payload, '$."paymentMode"') AS DOUBLE) = floor(CAST(json_extract(payload, '$."paymentMode"') AS DOUBLE)) AND abs(CAST(json_extract(payload, '$."paymentMode"') AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST(json_extract(payload, '$."paymentMode"') AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(json_extract(payload, '$."paymentMode"') AS DOUBLE) AS VARCHAR) END END ELSE json_extract_string(payload, '$."paymentMode"') END AS "paymentMode"
FROM ok),
v AS (SELECT *, CAST(CASE WHEN netAmount IS NOT NULL THEN TRY_CAST(nullif(regexp_extract(trim(netAmount), '^[+-]?(\d+\.?\d*|\.\d+)', 0), '') AS DOUBLE) ELSE coalesce(TRY_CAST(nullif(regexp_extract(trim(Amount), '^[+-]?(\d+\.?\d*|\.\d+)', 0), '') AS DOUBLE), 0) END AS DECIMAL(12,2)) AS n, CAST(coalesce(TRY_CAST(nullif(regexp_extract(trim(paidAmount), '^[+-]?(\d+\.?\d*|\.\d+)', 0), '') AS DOUBLE), 0) AS DECIMAL(12,2)) AS p FROM r WHERE TxnId IS NOT NULL AND (netAmount IS NULL OR TRY_CAST(nullif(regexp_extract(trim(netAmount), '^[+-]?(\d+\.?\d*|\.\d+)', 0), '') AS DOUBLE) IS NOT NULL) AND (CASE WHEN TxnOn IS NOT NULL THEN TRY_CAST(regexp_replace(trim(TxnOn), 'Z$', '') AS TIMESTAMP) IS NOT NULL WHEN date IS NOT NULL THEN TRY_CAST(regexp_replace(trim(date), 'Z$', '') AS TIMESTAMP) IS NOT NULL ELSE true END)),
w AS (SELECT *, coalesce(TRY_CAST(left(coalesce(TxnOn, date), 10) AS DATE), DATE '2026-06-11') AS due,
             CASE WHEN p >= n THEN 'Paid' WHEN p > 0 THEN 'Partial' ELSE 'Overdue' END AS st FROM v),
batch AS (SELECT seq, 'coll_txn_' || TxnId AS collection_id, 'txn_' || TxnId AS order_id, n AS amount_due, p AS amount_collected,
       due AS due_date, CASE WHEN st = 'Paid' THEN due END AS payment_date, st AS status
FROM w),
merged AS (SELECT collection_id,
  arg_min_null(order_id, seq) AS order_id,
  arg_min_null(amount_due, seq) AS amount_due,
  arg_min_null(due_date, seq) AS due_date,
  arg_max_null(amount_collected, seq) AS amount_collected,
  arg_max_null(status, seq) AS status,
  arg_max_null(payment_date, seq) AS payment_date
  FROM batch GROUP BY collection_id)
SELECT s.collection_id, s.order_id, s.amount_due, CASE WHEN k.collection_id IS NOT NULL THEN k.amount_collected ELSE s.amount_collected END AS amount_collected, s.due_date, CASE WHEN k.collection_id IS NOT NULL THEN k.payment_date ELSE s.payment_date END AS payment_date, CASE WHEN k.collection_id IS NOT NULL THEN k.status ELSE s.status END AS status
FROM collections s LEFT JOIN merged k ON k.collection_id = s.collection_id
UNION ALL
SELECT k.collection_id, k.order_id, k.amount_due, k.amount_collected, k.due_date, k.payment_date, k.status
FROM merged k WHERE k.collection_id NOT IN (SELECT collection_id FROM collections WHERE collection_id IS NOT NULL)
),
all_leads AS (SELECT lead_id, status FROM leads_crm
  UNION ALL SELECT lead_id, status FROM leads_txn WHERE lead_id NOT IN (SELECT lead_id FROM leads_crm))
SELECT 'team_leaders' AS table_name, count(DISTINCT tl_id) AS row_count FROM tl
UNION ALL SELECT 'bds', count(DISTINCT bd_id) FROM (SELECT bd_id FROM reps_crm UNION SELECT bd_id FROM reps_txn)
UNION ALL SELECT 'leads', count(DISTINCT lead_id) FROM all_leads
UNION ALL SELECT 'calls', count(DISTINCT call_id) FROM calls_m
UNION ALL SELECT 'sale_orders', count(DISTINCT order_id) FROM orders_m
UNION ALL SELECT 'followups', count(DISTINCT followup_id) FROM fu_m
UNION ALL SELECT 'collections', count(DISTINCT collection_id) FROM coll_m
UNION ALL SELECT 'bd_daily_calls', count(*) FROM (SELECT DISTINCT bd_id, CAST(call_timestamp AS DATE) FROM calls_m WHERE bd_id IS NOT NULL)
UNION ALL SELECT 'uncalled_leads', count(*) FROM all_leads WHERE status IS NOT NULL AND status NOT IN ('Converted', 'Lost')
