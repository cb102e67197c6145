-- High and low social-class flags per kept application.
SELECT SK_ID_CURR,
  CASE WHEN NAME_EDUCATION_TYPE IN ('Academic degree', 'Higher education')
        AND OCCUPATION_TYPE IN ('Accountants', 'Core staff', 'HR staff', 'High skill tech staff', 'IT staff',
                                'Managers', 'Medicine staff', 'Private service staff') THEN 1 ELSE 0 END AS HIGH_CLASS,
  CASE WHEN NAME_EDUCATION_TYPE IN ('Lower secondary', 'Secondary / secondary special')
        AND OCCUPATION_TYPE IN ('Cleaning staff', 'Cooking staff', 'Drivers', 'Laborers', 'Low-skill Laborers',
                                'Security staff', 'Waiters/barmen staff') THEN 1 ELSE 0 END AS LOW_CLASS
FROM applications WHERE coalesce(CODE_GENDER <> 'XNA', true) AND coalesce(NAME_INCOME_TYPE <> 'Maternity leave', true) AND coalesce(NAME_FAMILY_STATUS <> 'Unknown', true)
