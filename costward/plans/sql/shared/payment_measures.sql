sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // nullif(2 * count(cents), 0)) / 100
    AS avg_payment,
sum(cents) / 100 AS total_payment
