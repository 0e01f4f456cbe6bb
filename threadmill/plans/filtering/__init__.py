"""Filter lines by pattern matching, random sampling and set membership."""
