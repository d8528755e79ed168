"""Sources: JSON page bodies, JSON Lines files and paged HTTP reads."""
