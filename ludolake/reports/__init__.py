"""Dashboard feeds and analyses of the catalogue."""
