SELECT customer_id AS id, frozen AS a, region AS b, delicassen AS c,
       row_number() OVER (ORDER BY customer_id) <= round_even(0.7::DOUBLE * count(*) OVER (), 0) AS is_earlier
FROM grocery_customers
WHERE frozen IS NOT NULL AND region IS NOT NULL AND delicassen IS NOT NULL
