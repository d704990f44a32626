-- Each description with a-z in capitals and its spaces tidied.
SELECT description,
    trim(regexp_replace(
        translate(description, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ' +', ' ', 'g'
    ), ' ') AS folded
FROM (SELECT DISTINCT description FROM raw_transactions)
