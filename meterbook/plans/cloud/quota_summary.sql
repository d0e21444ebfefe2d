-- Count and vCPU quota of enabled non-personal home projects, and how many lack a quota.
SELECT CAST(count(*) AS BIGINT) AS projects, CAST(sum(quota_vcpus) AS BIGINT) AS quota_vcpus,
       CAST(count(*) FILTER (WHERE quota_vcpus IS NULL) AS BIGINT) AS missing_quota
FROM cloud_project WHERE enabled AND NOT personal AND lower(organisation) LIKE '%northgate%'
