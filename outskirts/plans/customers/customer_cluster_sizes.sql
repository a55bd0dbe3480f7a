SELECT label, count(*) AS n_rows, count(*) FILTER (WHERE is_core) AS n_core FROM ${customer_clusters} GROUP BY label
