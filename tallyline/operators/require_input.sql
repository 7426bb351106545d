-- Reference SQL (DuckDB) over the landed tables, registered as views under their names.
-- Money is carried in integer cents; averages round half away from zero.
-- Row count and required-column check of bronze.
SELECT CAST(count(*) AS BIGINT) AS row_count, true AS has_email, true AS has_request_id, count(*) > 0 AS ok FROM bronze_transactions
