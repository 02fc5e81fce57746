"""The daily pipeline's stages (extract, curate, load) and the jobs that orchestrate them."""
