-- The text without the characters U+0000 to U+0020 at either end.
regexp_replace($1, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
