-- Each keyed text's white-space word sequence with 0-based positions.
WITH w AS (
  SELECT doc_id, list_filter(regexp_split_to_array(lower(replace(text, 'İ', 'i' || chr(775))), '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda x: x <> '') AS ws
  FROM text_records WHERE text IS NOT NULL)
SELECT doc_id, CAST(unnest(range(0, len(ws))) AS INTEGER) AS pos, unnest(ws) AS word FROM w
