-- Orders after loading the whole payment feed: valid transactions merged into the stored orders.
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
