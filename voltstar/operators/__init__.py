"""Set-based operators: table rules, keys, relations, aggregates, profiles."""
