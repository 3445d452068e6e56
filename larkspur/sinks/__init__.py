"""Writers: the dead-letter set and the atomic table publisher."""
