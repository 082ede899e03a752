"""Layer materialisation and report jobs over landed tables."""
