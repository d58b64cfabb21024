"""Named jobs: each builds one lazy DataFrame from the staged tables."""
