-- Every exported record as text. Bytes outside well-formed UTF-8 are dropped, on their hex digits.
SELECT *,
       decode(unhex(regexp_replace(
           hex(record_bytes),
           '([0-7].|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB]|E[1-9ABCEF][89AB]|ED[89]).[89AB].'
               || '|(?:F0[9AB]|F[123][89AB]|F48).[89AB].[89AB].)|..',
           '\1', 'g'))) AS text
FROM purchase_csv
