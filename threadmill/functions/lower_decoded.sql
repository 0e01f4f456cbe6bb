-- The lower-cased text with its HTML 4 entities decoded.
{{decoded: lower($1); {{html_entities}} }}
