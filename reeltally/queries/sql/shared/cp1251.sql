-- The characters of cp1251 by byte. Byte 152 is undefined, and from 192 on come А to я in order.
cp1251 AS (
    SELECT code, CASE
        WHEN code < 128 THEN chr(code::INTEGER)
        WHEN code >= 192 THEN chr(code::INTEGER + 848)
        ELSE ('ЂЃ‚ѓ„…†‡€‰Љ‹ЊЌЋЏђ‘’“”•–—' || chr(65533) || '™љ›њќћџ' || chr(160) || 'ЎўЈ¤Ґ¦§Ё©Є«¬' || chr(173)
            || '®Ї°±Ііґµ¶·ё№є»јЅѕї')[code - 127]
    END AS symbol
    FROM range(256) t(code)
),
unfit AS (
    SELECT '[;\r\n]|[^\x00-\x7F' || string_agg(symbol, '') || ']' FROM cp1251 WHERE code >= 128 AND code <> 152
)
