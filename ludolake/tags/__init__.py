"""Player-assigned game tags: pivoted columns, string representations and similarity."""
