"""Jobs that evaluate the word lists against gold labels and learn improved lists."""
