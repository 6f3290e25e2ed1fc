"""Analytics that complement the scored table: star history, releases, downloads, contributors, topics and ecosystem."""
