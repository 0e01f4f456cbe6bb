-- The first token of a location that is a state code.
list_filter({{tokens: upper($1)}}, lambda token: list_contains({{us_states}}, token))[1]
