"""MLlib models for visa cases, bars and symbols."""
