-- Pipeline status and temperature of each CRM record with a lead id.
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
FROM ok)
SELECT seq, 'lead_' || trim(Lead_id) AS lead_id, CASE WHEN Sale_Number IS NOT NULL THEN 'Converted' WHEN trim(coalesce(Open_Closed, '')) = 'Closed' THEN 'Lost' WHEN regexp_matches(coalesce(stage, ''), '(?i)follow.?up required|interested|promise.?to.?pay|high intent|sales.?done') OR lower(coalesce(currentStatus, '')) = 'interested' THEN 'Interested' WHEN Sale_Amount IS NOT NULL THEN 'Proposal' ELSE 'Open' END AS status, CASE WHEN regexp_matches(coalesce(stage, ''), '(?i)promise.?to.?pay|high intent|interested|sales.?done') OR regexp_matches(coalesce(currentStatus, ''), '(?i)promise.?to.?pay|high intent|interested') THEN 'Hot' WHEN regexp_matches(coalesce(stage, ''), '(?i)follow.?up required|call back later') THEN 'Warm' ELSE 'Cold' END AS temperature
FROM r WHERE Lead_id IS NOT NULL
