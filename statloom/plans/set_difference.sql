-- Elements in some R list and in no list with another label.
SELECT element FROM (SELECT label, unnest(members) AS element FROM member_sets) WHERE element IS NOT NULL
GROUP BY element HAVING bool_or(label = 'R') AND NOT bool_or(label <> 'R')
