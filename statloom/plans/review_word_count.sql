-- Occurrences of each lower-cased white-space word over the review texts.
SELECT word, count(*) AS n
FROM (SELECT unnest(list_filter(regexp_split_to_array(lower(replace(review_text, 'İ', 'i' || chr(775))), '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda w: w <> '')) AS word
      FROM reviews WHERE review_text IS NOT NULL)
GROUP BY word
