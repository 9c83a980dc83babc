-- Elements occurring exactly once over all lists, in an R list.
SELECT element FROM (SELECT label, unnest(members) AS element FROM member_sets) WHERE element IS NOT NULL
GROUP BY element HAVING count(*) = 1 AND bool_or(label = 'R')
