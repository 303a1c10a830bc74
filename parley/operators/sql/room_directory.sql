-- Room names and page links.
SELECT id, name, '/rooms/' || slug || '/' AS link FROM rooms
