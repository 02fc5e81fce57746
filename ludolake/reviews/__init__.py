"""Review text and vote analysis. Every job deduplicates reviews to their latest version."""
