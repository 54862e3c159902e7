"""Topic-level jobs: decoding, publishing, maintenance and monitoring."""
