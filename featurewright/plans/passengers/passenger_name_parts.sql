-- Title, surname, regex title, name length and first ticket character per passenger.
SELECT PassengerId,
  CASE WHEN strpos(Name, ', ') > 0 THEN split_part(split_part(Name, ', ', 2), '.', 1) END AS Title,
  split_part(Name, ',', 1) AS Surname,
  nullif(regexp_extract(Name, ' ([A-Za-z]+)\.', 1), '') AS regex_title,
  CAST(length(Name) AS INTEGER) AS Name_Len,
  nullif(substr(Ticket, 1, 1), '') AS Ticket_Lett
FROM passengers
